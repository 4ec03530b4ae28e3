"""Document operators on small made-up texts, against plain Python."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm import line_dedup, near_duplicates, packing, personal_data, quality_model, repetition, source_mix, token_counts
from shopfloor.llm.components import connected_components
from shopfloor.llm.tokenizer import Vocabulary
from shopfloor.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, id string, _id string"
BASE = " ".join(f"word{k}" for k in range(60))
# Made up for the test: ordinary, odd, repeated and very long texts, and one row with no values at all.
TEXTS = [BASE, BASE, BASE.replace("word30", "other"), BASE.replace("word5 ", "x ").replace("word50 ", "y "), "", None, " \t\n", "one", "ONE", "one two",
         "é ü ß x", "a b c d e f g h i j " * 5, "long " * 70_000 + "end", "<|endoftext|> tail", "line\nline\n\nline \nx", "\x00\x1c\x85 odd"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", [None, "b", "a"][k % 3], 0, "s", "i", "u") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[0], (None, None, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def grouped(texts, n, percent=80):
    """Smallest index reachable from each text over links between similar sets."""
    sets, label = [shingles(t, n) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return label


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_equal_brute_force(docs, empty, n):
    found = near_duplicates.near_duplicates(docs, n).collect()
    want = grouped(TEXTS, n)
    assert len(found) == len(TEXTS) + 2
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        (k, len(shingles(t, n)), want[k], want[k] == k) for k, t in enumerate(TEXTS)}
    assert near_duplicates.near_duplicates(empty, n).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_take_part_in_links(spark):
    near = [BASE, f"{BASE} end", f"{BASE} stop", "quite another text", "quite another text"]
    for ids, want in [((None, 7, 8, 1, 1), [7]), ((None, None, None, 1, 1), [None]), ((3, 3, 3, 1, 1), [3])]:
        rows = near_duplicates.near_duplicates(spark.createDataFrame(list(zip(ids, near)), "doc_id long, text string"), 2).collect()
        assert [r.component_id for r in rows if r.n_shingles > 2] == want * 3
        assert [r.doc_id for r in rows if r.n_shingles > 2 and r.kept] == want
        assert [r.kept for r in rows if r.n_shingles == 2] == [True, True]  # one row that repeats


def test_repeated_rows_are_compared_once(spark):
    rows = spark.range(2000).selectExpr("id % 2 doc_id", f"if(id % 2 = 0, '{BASE}', '{BASE} end') text")
    docs = rows.selectExpr("doc_id id", "text")
    sketches = near_duplicates.near_duplicates(rows, 2)
    assert {(r.doc_id, r.component_id) for r in sketches.collect()} == {(0, 0), (1, 0)} and sketches.count() == 2000
    keys = {r.text: r.k for r in docs.selectExpr("text", "xxhash64(text) k").distinct().collect()}
    sets = near_duplicates.sketch_documents(rows, 2).select("set_key", "text_key").distinct().collect()
    classes = spark.createDataFrame([(r.set_key, (int(r.text_key != keys[BASE]), r.text_key)) for r in sets], "set_key binary, first struct<id: long, text_key: long>")
    pair = spark.createDataFrame([(sets[0].set_key, sets[1].set_key)], "a binary, b binary")
    assert near_duplicates.confirm(pair, docs, classes, 2, 80).count() == 1


def test_links_between_copies_that_miss_the_centre(spark):
    """Copies with growing numbers of changed words: neighbours link, the ends do not."""
    words = [f"w{k}" for k in range(200)]
    texts = [" ".join(f"new{k}" if k < 6 * step else w for k, w in enumerate(words)) for step in range(12)]
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(grouped(texts, 2)))


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 120)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 120)}


def test_repetition_equals_brute_force(docs, empty):
    for r in repetition.judge_repetition(docs).filter("doc_id is not null").collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (r.kept and r.base_failed)
    assert repetition.judge_repetition(empty).count() == 0


def test_personal_data_boundaries(spark, docs, empty):
    # Made up for the test: no address, number or token here is real.
    text = ("é mail a.b@c@d-e.example.org. or x@y, ip 1.2.3.4.5 and 300.1.1.1, card 4539 1488-0343 6467, "
            'call +1 (555) 010-9999) or +12, token = "ab12cd34ef56", http://joe:pw1@host.example/x')
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    spans = [(k, text[int(a) : int(b)]) for k, a, b in (s.split(":") for s in found.spans.split(","))]
    assert spans == [("email", "c@d-e.example.org"), ("email", "pw1@host.example"), ("ip", "1.2.3.4"), ("card", "4539 1488-0343 6467"),
                     ("phone", "+1 (555) 010-9999"), ("account", "ab12cd34ef56"), ("url", "joe:pw1@host.example/x")]
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == len(TEXTS) + 2 and all(r.spans == "" for r in rows)
    assert personal_data.find_personal_data(empty).count() == 0


# Made up for the test: sample numbers from format descriptions and invented secrets.
@pytest.mark.parametrize("text, want", [
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC", "DE89 3704 0044 0532 0130 00"), ("iban ES9121000418450200051332.", "ES9121000418450200051332"),
    ("IBAN ES91 2100 0418 4502 0005 1332 at the bank", "ES91 2100 0418 4502 0005 1332"), ("IBAN: DE88 3704 0044 0532 0130 00", None),
    ("SSN 078-05-1120", "078-05-1120"), ("ssn is 078 05 1120,", "078 05 1120"), ("passport AB1234567", "AB1234567"), ("Passport number: C01X00T47", "C01X00T47"),
    ("account number: 12345678", "12345678"), ('{"password": "not so secret"}', "not so secret"), ('{"api_key": "ab12cd34ef56"}', "ab12cd34ef56"),
    ("accounting 12345678", None), ("passport control", None), ('the secret: "be kind"', None)])
def test_numbers_and_secrets_after_cues(text, want):
    found = [text[a:b] for kind, a, b in personal_data.personal_spans(text, personal_data.anchors()) if kind == 4]
    assert found == ([want] if want else [])


def test_token_counts_use_and_extend_the_cache(spark, docs, empty, vocabulary, library):
    cache = f"{run_dir(spark, 'test')}/cache"
    assert token_counts.count_tokens(empty, vocabulary, cache).count() == 0
    for part in (docs.filter("doc_id < 5"), docs, docs):
        for r in token_counts.count_tokens(part, vocabulary, cache).filter("doc_id is not null").collect():
            text = TEXTS[r.doc_id] or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    rows = spark.read.parquet(cache)
    assert rows.count() == rows.select("content").distinct().count() == len({t or "" for t in TEXTS})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers(name):
    coder = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name)).encoder()
    assert [len(ids) > 0 for ids in coder(["some words", ""])] == [True, False]


def test_encoder_equals_the_library_on_all_kinds_of_characters(vocabulary, library):
    texts = [f"a{c}b {c}1{c}{c}. {c}  {c}\n{c}'s" for c in map(chr, [*range(0x3000), *range(0xFE00, 0x10000), *range(0x1F000, 0x1F700)])]
    assert [list(x) for x in vocabulary.encoder()(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_is_a_gapless_round_trip(docs, empty, vocabulary, library):
    pieces = packing.pack(docs, vocabulary).toPandas()
    texts = dict(enumerate(TEXTS)) | {None: None}
    for key, text in texts.items():
        own = pieces[pieces.doc_id.isna() if key is None else pieces.doc_id == key].sort_values(["start", "sequence_id"])
        own = own[~own.start.duplicated()] if key == 0 else own  # this row stands in the table twice
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        if key != 0:
            assert b"".join(own.ids) == ids.tobytes()
        assert (own.doc_tokens == len(ids)).all()
    assert all(zlib.crc32(i) == c and len(i) == 4 * n for i, c, n in zip(pieces.ids, pieces.ids_crc32, pieces.length))
    placed = pieces.sort_values(["sequence_id", "offset"])
    stream = placed.sequence_id * 1024 + placed.offset
    assert (stream.to_numpy() == np.concatenate([[0], placed.length.cumsum()[:-1]])).all()
    assert packing.pack(empty, vocabulary).count() == 0


def test_every_source_is_packed_at_its_share(spark, vocabulary):
    """One source with half of the tokens, 300 with several documents each: none comes in a run."""
    rows = [(k, "one two three four " * 50, "big" if k % 2 else f"site{k // 2 % 300}") for k in range(6000)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1), vocabulary).toPandas()
    place = (pieces.sequence_id * 1024 + pieces.offset) / pieces.length.sum()
    for source, own in pieces.groupby("source"):
        middle = (place[own.index] * own.length).sum() / own.length.sum()
        assert abs(middle - 0.5) < 0.15, source
        assert place[own.index].max() - place[own.index].min() > 0.7, source


def test_mix_meets_targets_and_reruns_agree(spark, docs, empty):
    rows = spark.range(400).selectExpr("id doc_id", "repeat('w ', int(id % 37)) text", "case when id < 250 then 'big' when id < 390 then 'mid' when id < 395 then null else 'tiny' end source")
    found = source_mix.mix_sources(rows)
    first = sorted(map(tuple, found.collect()))
    assert first == sorted(map(tuple, source_mix.mix_sources(rows.repartition(7)).collect()))
    by_source = found.join(rows, "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.sum("size").alias("size")).collect()
    total = sum(r["size"] for r in by_source)
    assert all(abs(r.taken - r.target) <= 1 and r.target <= 3 * r["size"] for r in by_source)
    assert abs(sum(r.target for r in by_source) - total) < 1e-6 * total
    assert all(r.taken <= 3 * r["size"] for r in found.collect())
    mixed = source_mix.mixed_documents(rows)
    words = mixed.selectExpr("doc_id", "size(split(trim(text), ' ')) n").groupBy("doc_id").agg(F.sum("n").alias("n"))
    assert {r.doc_id: r.n for r in words.collect()} == {r.doc_id: r.taken for r in found.filter("taken > 0").collect()}
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.mix_sources(docs).count() == docs.count()
    assert source_mix.mix_sources(empty).count() == source_mix.mixed_documents(empty).count() == 0


def plain_targets(sizes):
    """Targets of sources ``sizes`` at weights 1, 2, 3: shared out again until no source gives over three times its size."""
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    fixed = {}
    while True:
        left, weight = sum(sizes.values()) - sum(fixed.values()), sum(w for s, w in weights.items() if s not in fixed)
        share = {s: left * w / weight for s, w in weights.items() if s not in fixed}
        over = {s: 3 * sizes[s] for s, t in share.items() if t > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def test_targets_equal_a_plain_loop_and_the_budget_is_spent(spark):
    counts = {"a": 900, "b": 3, "c": 40, "d": 0, "ä": 700, "e": 5, "f": 1, None: 60}
    rows = [(k, " ".join(["w"] * (n // 3 + (k % 3 < n % 3))), s) for j, (s, n) in enumerate(counts.items()) for k in range(3 * j, 3 * j + 3)]
    found = source_mix.mix_sources(spark.createDataFrame([*rows, (90, None, "d")], "doc_id long, text string, source string")).collect()
    source, want = {k: s for k, _, s in rows} | {90: "d"}, plain_targets(counts)
    taken = Counter()
    for r in found:
        assert r.target == pytest.approx(want[source[r.doc_id]]) and r.source_size == counts[source[r.doc_id]] and r.taken <= 3 * r["size"]
        assert (r.finish is None) == (r.target == 0)
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - t) < 1 for s, t in want.items()) and sum(taken.values()) == sum(counts.values())
    same = source_mix.mixed_documents(spark.createDataFrame([(1, "a b c d", "x")] * 4 + [(1, "e f", "x")], "doc_id long, text string, source string"))
    assert sum(len(r.text.split()) for r in same.collect()) == 18


def test_only_lines_on_many_sites_go(spark, docs, empty):
    body = "\n".join(f"own line {k}" for k in range(5))
    rows = [(k, f"{body} {k}\n  menu \n\nrare", f"site{k % 12}") for k in range(36)] + [(99, "menu", "z"), (100, None, "z"), (101, "menu\nx and more text than that", None)]
    rows += [(200 + k, f"seen by nine {k}\nnine", f"site{k % 9}") for k in range(27)]
    found = {r.doc_id: r.text for r in line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0] == "own line 4 0\n"  # all else stands on twelve sites
    assert found[99] == "" and found[100] is None  # the row of a text that is nothing but a common line stays
    assert found[101] == "x and more text than that"
    assert found[200] == "seen by nine 0\nnine"
    outer = spark.createDataFrame([(k, f"own {k}\n{' ' * (k % 3)}\t menu\t \r", f"site{k}") for k in range(12)], "doc_id long, text string, source string")
    assert {r.text for r in line_dedup.remove_widespread_lines(outer).collect()} == {f"own {k}" for k in range(12)}
    same = line_dedup.remove_widespread_lines(docs)
    assert same.count() == docs.count() and same.columns[: len(docs.columns)] == docs.columns
    assert line_dedup.remove_widespread_lines(empty).count() == 0


def test_short_pages_lose_boilerplate_and_copies_keep_their_lines(spark):
    notice = "all rights reserved by the owners of this site and their partners"
    rows = [(k, f"page {k}\n{notice}", f"site{k}") for k in range(12)]
    article = "\n".join(" ".join(f"w{line}x{k}" for k in range(20)) for line in range(10))
    rows += [(100 + k, f"{article}\n{notice}\nreprint {k // 2}", f"site{k}") for k in range(24)]
    found = {r.doc_id: r for r in line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all((found[k].text, found[k].removed_lines, found[k].removed_chars) == (f"page {k}", 1, len(notice) + 1) for k in range(12))
    assert all(found[100 + k].text == f"{article}\nreprint {k // 2}" for k in range(24))


def test_quality_model_learns_a_local_pattern(spark, docs, empty):
    rng = np.random.default_rng(1)
    plain = [" ".join(rng.choice(["stone", "river", "of", "the", "light"], 60)) for _ in range(300)]
    texts = [t if k % 3 else t[:150] + " ### $$$ " + t[150:] for k, t in enumerate(plain)]
    labels = np.array([int(k % 3 > 0) for k in range(300)])
    model = quality_model.fit(texts[:200], labels[:200], steps=200)
    assert ((model.scores(texts[200:]) >= 0.3) == labels[200:]).mean() > 0.95
    long = "the river of light " * 50_000
    assert model.scores([long + "### $$$ ### $$$ " + long])[0] < model.scores([long])[0]
    scored = quality_model.score_quality(docs, model)
    assert scored.count() == docs.count() and scored.filter("score between 0 and 1 and predicted = int(score >= 0.3)").count() == docs.count()
    assert quality_model.score_quality(empty, model).count() == 0
    labels = spark.createDataFrame([(k, k % 2) for k in range(12)] + [(None, 1), (3, None)], "doc_id long, quality int")
    quality_model.train_quality_model(docs, labels)
