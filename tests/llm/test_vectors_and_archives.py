"""Vector search and web archives on small made-up rows, against plain Python."""

import gzip
import hashlib
import json

import numpy as np

from shopfloor.llm import archives, vector_search
from shopfloor.session import run_dir


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    # Lengths differ widely, vectors repeat, and scores tie.
    rows = [(k, (rng.standard_normal(12) * 3 ** (k % 5)).tolist()) for k in range(300)] + [(k, [1.0] * 12) for k in range(300, 340)]
    odd = [(500, None), (550, [None] + [1.0] * 11), (600, [float("nan")] + [1.0] * 11), (650, [float("inf")] + [1.0] * 11), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + rows[:1] + odd, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, vector_search.top_k(table, table.filter("vec_id % 50 = 0"), 5).collect()))
    ids, v = np.array([k for k, _ in rows]), np.floor(256 * np.array([x for _, x in rows])).astype(int)
    want = []
    for q in range(0, 340, 50):
        score = v @ v[q]
        best = [k for k in np.lexsort((ids, -score)) if k != q][:5]
        want += [(q, rank, int(ids[k]), int(score[k])) for rank, k in enumerate(best, 1)]
    assert found == want
    few = table.filter("vec_id in (0, 1, 50)")
    assert vector_search.top_k(few, few.filter("vec_id = 0")).count() == 2
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0


def test_negative_scores_and_queries_from_elsewhere(spark):
    """Thousands of equal vectors over several batches, all on the far side of the query."""
    table = spark.range(1, 5001).selectExpr("id vec_id", "array(if(id % 5 = 0, 2d, 1d), 0.5d) embedding").coalesce(1)
    asked = spark.createDataFrame([(9001, [-1.0, -1.0]), (9002, [1.0, 1.0])], "vec_id long, embedding array<double>")
    found = sorted(map(tuple, vector_search.top_k(table, asked).collect()))
    assert found == ([(9001, k, v, -256 * 384) for k, v in enumerate([1, 2, 3, 4, 6], 1)] + [(9002, k, 5 * k, 256 * 640) for k in range(1, 6)])


def test_parts_with_equal_starts_go_to_different_tasks(spark):
    parts = spark.createDataFrame([(f"archive-{k}", 0) for k in range(16)], "archive string, start long")
    used = archives.one_per_task(parts, "archive", "start").selectExpr("spark_partition_id() task").distinct().count()
    assert used == 16


def test_pages_survive_the_archives(spark):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a.example/\r\nx", long), (2, "http://b.example", long), (3, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", ""), (8, "u", "x" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    want = set()
    for key, _, html in pages:
        raw = (html or "").encode()
        revisit = html == long and key != 3
        want.add((key, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    assert set(map(tuple, archives.archive_pages(table).collect())) == want
    assert archives.archive_pages(table.limit(0)).count() == 0


def test_every_record_is_a_member_at_its_offset(spark):
    folder = run_dir(spark, "test")
    table = spark.createDataFrame([(k, "u", f"page {k}") for k in range(20)], "page_id long, url string, html string").coalesce(1)
    index = archives.normalise_archives(archives.write_archives(table, f"{folder}/a"), f"{folder}/b").collect()
    assert len(index) == 20
    for r in index:
        files, path = archives.store(r.archive)
        content = files.open_input_file(path).read()
        member = gzip.decompress(content[r.offset : r.offset + r.length])
        assert member.startswith(b"WARC/1.1\r\n") and r.record_id.encode() in member
    side = files.open_input_file(f"{path}.index.jsonl").read().decode().splitlines()
    assert {json.loads(x)["offset"] for x in side} == {r.offset for r in index}
