"""Text operators against brute force, on small rows made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from kestrel.llm import jaccard, language, lines, mixing, packing, quality, sketch, suffixes
from kestrel.llm.token_files import KeyIndex

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, copies string"
LINE = "This line is long enough to count, and it is shared by many documents."
WORDS = " ".join(f"word{i}" for i in range(120))


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids, texts and sources, empty and long texts, repeated rows, columns with clashing names."""
    texts = [None, "", " \n\t", "one", WORDS, WORDS, WORDS.replace("word60", "other"), "x" * 30_000,
             *[f"{LINE}\nOwn {i}." for i in range(6)]]
    rows = [(i, t, "en" if i % 2 else None, None if i == 4 else f"s{i % 3}", 0, "a", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, "No id.", None, None, None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_languages(odd, empty):
    model = language.fit_languages(odd)
    rows = language.identify_language(odd, model).collect()
    assert len(rows) == 16 and {r.lang_pred for r in rows if not (r.text or "").strip()} == {"und"}
    assert language.identify_language(empty, language.fit_languages(empty)).count() == 0


def test_texts_in_no_known_language_are_dropped(spark):
    english = "the weather was fine and the children played in the garden until their mother called them in".split()
    german = "das wetter war schön und die kinder spielten im garten bis ihre mutter sie in das haus rief".split()
    draw = np.random.default_rng(5)
    rows = [(" ".join(draw.choice(words, 20)), lang) for words, lang in ((english, "en"), (german, "de")) for _ in range(50)]
    # Made up for the test: random letters, and a language without labelled texts.
    junk = ["".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz  "), 200)) for _ in range(20)]
    junk.append("Погода была хорошая, и дети играли в саду, пока мама не позвала их домой.")
    docs = spark.createDataFrame([*rows, *((t, None) for t in junk), ("the garden", None)], "text string, lang string")
    assert Counter(language.keep_identified(docs).collect()) == Counter([*rows, ("the garden", None)])


def test_rare_languages_keep_a_prototype(spark):
    rows = [(f"common words {chr(97 + i % 26)}{'x' * (i // 26)}", "en") for i in range(2000)]
    docs = spark.createDataFrame([*rows, ("seltene worte", "de"), ("mots rares", "fr")], "text string, lang string")
    assert language.fit_languages(docs, max_docs=20).languages == ["de", "en", "fr"]


def test_shared_lines_stay_in_the_last_document(odd, empty):
    rows = {r.doc_id: r for r in lines.drop_repeated_lines(odd).collect()}
    assert rows[13].text == f"{LINE}\nOwn 5." and rows[8].text == "Own 0." and rows[8].n_dropped == 1
    assert rows[0].text is None and rows[0].n_lines == 1
    assert lines.drop_repeated_lines(empty).count() == 0


def test_repeated_strings(odd, empty):
    docs = [r.text.encode() if r.text else b"" for r in odd.collect()]
    seen = Counter(d[i:i + 200] for d in docs for i in range(len(d) - 199))
    removed = sum(int((np.convolve([seen[d[i:i + 200]] > 1 for i in range(len(d) - 199)], np.ones(200)) > 0).sum())
                  for d in docs if len(d) >= 200)
    for most in (suffixes.MOST, 1):
        assert sum(r.n_removed for r in suffixes.cut_repeats(odd, most).collect()) == removed
    assert suffixes.cut_repeats(empty).count() == 0


def test_equal_suffixes_that_others_go_on_from():
    # The first and last text end alike behind the anchor, the others go on from there.
    before, end = [b"x" * 136, b"y" * 136, b"x" * 136, b"y" * 136], b"e" * 100
    assert suffixes.reaches(before, [end, end + b"1", end + b"2", end]) == [(136, 100)] * 4


def test_near_duplicates(odd, empty):
    rows = {r.doc_id: r for r in jaccard.near_duplicates(odd).collect()}
    assert [rows[i].class_id for i in (4, 5, 6)] == [4, 4, 4] and rows[4].n_links == 2
    assert rows[0].n_links == 0 and rows[1].class_id == 1
    assert jaccard.near_duplicates(empty).count() == 0
    assert jaccard.keep_one_of_each(odd).columns == odd.columns


def test_near_copies_stay_together_when_buckets_are_split(spark):
    texts = [" ".join(f"form{g}word{i}" if i != 60 else f"name{c}" for i in range(120)) for g in range(40) for c in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = jaccard.near_duplicates(docs, small=3).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in rows} == {(i, i - i % 6, 5) for i in range(240)}


def test_links_equal_brute_force_where_many_texts_share_a_passage(spark):
    draw = np.random.default_rng(7)
    passage = [f"passage{i}" for i in range(60)]
    texts = []
    for group in range(60):
        own = [f"w{x}" for x in draw.integers(0, 5000, 90)]
        for copy in range(1 + group % 4):
            words = [*own[:40], *(passage if group % 4 else []), *own[40:]]
            words[3 * copy] = f"new{copy}"
            texts.append(" ".join(words))
    bags = [set(jaccard.shingles(t).tolist()) for t in texts]
    right = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in bags) - 1 for i, a in enumerate(bags)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for small in (4, 10_000):
        assert {r.doc_id: r.n_links for r in jaccard.near_duplicates(docs, small=small).collect()} == right


def test_links_count_once_when_a_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 6)
    texts = [" ".join([*(f"passage{p}word{i}" for i in range(90)), *(f"own{p}text{d}word{i}" for i in range(30))])
             for p in range(30) for d in range(8)]
    texts += [f"{t} end" for t in texts[::8]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    links = {r.doc_id: r.n_links for r in jaccard.near_duplicates(docs).collect()}
    assert links == {i: int(i % 8 == 0 or i >= 240) for i in range(270)}


def test_texts_without_an_id_have_links(spark):
    docs = spark.createDataFrame([(None, WORDS), (7, WORDS.replace("word60", "other"))], "doc_id long, text string")
    assert {(r.doc_id, r.class_id, r.n_links) for r in jaccard.near_duplicates(docs).collect()} == {(None, 7, 1), (7, 7, 1)}


def test_different_texts_with_one_id_stay(spark):
    other = WORDS.replace("word", "term")
    rows = [(1, WORDS), (1, other), (1, other), (1, None), (2, other.replace("term60", "new")), (3, "Own words.")]
    kept = jaccard.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(kept.collect()) == Counter([(1, WORDS), (1, other), (1, None), (3, "Own words.")])


def test_sketches(odd, empty):
    rows = sketch.with_next(odd.selectExpr("doc_id", "coalesce(text, '') text").withColumn(
        "sketch", sketch.sketch(sketch.F.col("text"))), bucket_rows=3)
    near = {r.doc_id: r for r in rows.withColumn(
        "near", sketch.likeness(rows.sketch, rows.next_sketch)).collect()}
    assert near[4].near == 1 and near[3].near == 0 and near[13].next_text == "No id."
    none = empty.select("doc_id", "text").withColumn("sketch", sketch.sketch(sketch.F.col("text")))
    assert sketch.with_next(none).count() == 0


def test_mixture(odd, empty):
    rows = mixing.mix_sources(odd).collect()
    assert len(rows) == 16 and all(0 <= r.copies <= 3 for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mixing.mix_sources(empty).count() == 0 and mixing.take_mix(odd).columns == odd.columns


def test_packing_keeps_every_token(odd, empty):
    lengths = [1, 5000, 4096, 90, 3000, 1200, 0]
    packed = packing.pack(lengths)
    assert all(sum(p[2] for p in s) <= 4096 for s in packed)
    for doc, size in enumerate(lengths):
        spans = sorted((p[1], p[2]) for s in packed for p in s if p[0] == doc)
        assert sum(n for _, n in spans) == size and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))
    assert packing.pack_texts(odd).where("start = 0").count() == 16 and packing.pack_texts(empty).count() == 0


def test_key_index_finds_its_keys_only():
    keys = KeyIndex.hashes(np.arange(5000), np.zeros(5000, np.int64))
    index, slots = KeyIndex.build(keys)
    assert sorted(slots) == list(range(5000)) and (index.find(keys) == slots).all()
    others = KeyIndex.hashes(np.arange(5000, 9000), np.zeros(4000, np.int64))
    assert (index.find(others) == -1).mean() > 0.99


def test_binomial_bound_and_quality(spark, odd, empty):
    at_most = spark.range(1).select(quality.at_most(quality.F.lit(3), quality.F.lit(100), 0.1).alias("p")).first().p
    assert at_most == pytest.approx(0.00783649, rel=1e-4)
    labels = spark.createDataFrame([(4, 1), (4, None), (None, 1)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge(odd, labels).collect()}
    assert rows[4].kept and rows[0].base_failed and quality.judge(empty, labels).count() == 0
