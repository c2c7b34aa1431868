"""Text operators against brute force and round trips, on small rows made up for the tests."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tillroll.llm import bpe, chat, decontamination, fuzzy_lines, html_text, merkle, ngram_join, repeats, secrets, toxicity

BASE = " ".join(f"w{i * i % 97}" for i in range(60))
TEXTS = [
    BASE, BASE, BASE.replace("w4 ", "changed ", 1), "short text", "Short  TEXT", "", None, "\n \t ", "same " * 70,
    "intro " + BASE[:150] + " outro", "é ü 日本 words " + BASE[60:], BASE + " tail",
]
SCHEMA = "doc_id long, text string, class string, n_words string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", None) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def test_near_copies_equal_brute_force(docs, no_docs):
    sets = []
    for text in TEXTS:
        w = _words((text or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_groups(docs, 4, 85).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert ngram_join.ngram_groups(no_docs).count() == 0


def test_near_copies_around_the_threshold_equal_brute_force(spark, monkeypatch):
    # Made-up copies of one text with a few words changed; small blocks deal them to many tasks.
    monkeypatch.setattr(ngram_join, "_BLOCK_GRAMS", 1000)
    rng = np.random.default_rng(3)
    texts = []
    for i in range(80):
        words = [f"v{j}" for j in range(120)]
        for at in rng.choice(120, rng.integers(1, 5), replace=False):
            words[at] = f"x{i}_{at}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 4]) for i in range(117)} for t in texts]
    group = list(range(80))
    for _ in range(8):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.ngram_groups(rows, 4, 85).collect()}
    assert got == dict(enumerate(group)) and 1 < len(set(group)) < 80


def test_only_large_sets_that_may_link_are_compared_whole():
    rng = np.random.default_rng(5)
    grams = np.unique(rng.integers(0, 1 << 63, 40000, dtype=np.uint64))
    rng.shuffle(grams)
    # Two unlike sets, two of unlike sizes, and two near copies whose parities have 4096 and 8192 buckets.
    pairs = [(grams[:20000], grams[20000:]), (grams[:5000], grams[:14000]), (grams[:4000], grams[:4400])]
    sides = {}
    for side, sets in zip("ab", zip(*pairs, strict=True), strict=True):
        sides |= {side: [0, 1, 2], f"n_{side}": [len(x) for x in sets], f"bits_{side}": [ngram_join._parities(x) for x in sets]}
    (kept,) = ngram_join._may_link(80)(iter([pa.RecordBatch.from_pydict(sides)]))
    assert kept.to_pydict() == {"a": [2], "b": [2]}

    for i, (a, b) in enumerate(pairs):
        bits = [ngram_join._parities(a), ngram_join._parities(b)]
        rows = pa.table({"b": [9, 9], "class": [1, 2], "component": [1, 2], "n": [len(a), len(b)], "bits": bits})
        assert ngram_join._with_partners(80)(rows)["class"].to_pylist() == ([1, 2] if i == 2 else [])


def test_repeated_passages_equal_brute_force(docs, no_docs):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        w = _words(text)
        keep = [True] * len(w)
        for j in range(len(w) - 19):
            window = tuple(w[j : j + 20])
            if window in seen:
                keep[j : j + 20] = [False] * 20
            seen.add(window)
        want[i] = (" ".join(x for x, k in zip(w, keep, strict=True) if k), len(w), keep.count(False))
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeats.without_repeats(docs).collect()} == want
    assert repeats.without_repeats(no_docs).count() == 0


def test_benchmark_passages(spark, docs, no_docs):
    items = spark.createDataFrame([(1, BASE[100:180]), (2, "short, TEXT!"), (3, None), (None, "日本")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.with_benchmark_hits(docs, items).collect()}
    assert {i for i, r in rows.items() if 2 in r.item_ids} == {3, 4}
    assert {i for i, r in rows.items() if 1 in r.item_ids} >= {0, 1, 11}
    assert rows[10].hit_words[:1] == [2] and rows[6].hit_words == [] and rows[8].hit_words == []
    blocks = {r.doc_id: r for r in decontamination.with_benchmark_hits(docs, items, block_bytes=40).collect()}
    assert {i: sorted(r.hit_words) for i, r in blocks.items()} == {i: sorted(r.hit_words) for i, r in rows.items()}
    assert decontamination.with_benchmark_hits(no_docs, items.limit(0)).count() == 0


def test_tokens_equal_the_public_library(docs, no_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    more = docs.select("doc_id", F.concat("text", F.lit("<|endoftext|> It's ΣΑΣ 42 <| unseenwordunseen")).alias("text"))
    for rows in (docs, more):
        model = bpe.compile_model(rows, path)
        texts = {r.doc_id: r.text for r in rows.collect()}
        for r in bpe.decode(bpe.encode(rows, model), model).collect():
            ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(r.ids, "<u4").tolist() == ids
            assert r.decoded == reference.decode(ids, skip_special_tokens=False)
    assert bpe.encode(no_docs, bpe.compile_model(no_docs, path)).count() == 0


def test_toxicity_learns_disguised_words_and_scores_held_out_texts(spark, no_docs):
    # Invented insults and sentences.
    rng = np.random.default_rng(1)
    plain = lambda: " ".join(rng.choice([f"{a}{b}" for a in "bdfgklm" for b in ("ana", "eru", "iso", "otu")], 30))
    rows = [(i, plain() + (" you zorgface " if i % 2 else " "), i % 2) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(texts.drop("toxic"), texts.where("doc_id < 300").select("doc_id", "toxic"))
    held_out = toxicity.with_toxicity(texts.where("doc_id >= 300"), lexicon)
    assert held_out.where((F.col("toxicity") >= 0.7) != (F.col("toxic") == 1)).count() == 0
    odd = spark.createDataFrame([(1, plain() + " z0rgfасe"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.toxicity >= 0.7 for r in toxicity.with_toxicity(odd, lexicon).orderBy("doc_id").collect()] == [True, False, False]
    nothing = toxicity.learn(no_docs, texts.limit(0))
    assert toxicity.with_toxicity(odd, nothing).where("toxicity >= 0.7").count() == 0


def test_chats_of_all_layouts_round_trip(spark):
    # Made-up turns that contain the template's own markup.
    said = [("user", "&lt;| <|end|>\n<|turn|>"), ("assistant", "a & b <|text|> \\ <"), ("assistant", "")]
    listed = spark.createDataFrame([(1, [{"role": r, "content": t} for r, t in said])], "conv_id long, messages array<struct<role:string,content:string>>")
    by_turn = spark.createDataFrame([(1, i, r, t, "x") for i, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string, said string")
    for records in (listed, by_turn):
        pieces = chat.format_chats(chat.canonical_turns(records))
        row = pieces.select(chat.read_turns(chat.formatted_text(F.col("pieces"))).alias("t"), chat.loss_text(F.col("pieces")).alias("loss")).first()
        assert [(t.role, t.text) for t in row.t] == said
        assert row.loss == said[1][1]
    asked = spark.createDataFrame([("do", "this", "done")], "instruction string, input string, output string")
    assert [tuple(t) for t in chat.canonical_turns(asked).first().turns] == [("user", "do\n\nthis"), ("assistant", "done")]
    with pytest.raises(ValueError, match="no mapping"):
        chat.canonical_turns(spark.range(1))


def test_fingerprints_tell_equal_alike_and_changed_texts(spark, docs):
    marks = {r.doc_id: r.fingerprint for r in merkle.fingerprints(docs).collect()}
    assert marks[0] == marks[1] != marks[2] and marks[5] == marks[6]
    pair = spark.createDataFrame([("a b\nc d\n\ne f\n", "a b\nc x\n\ne f\n")], "a string, b string")
    places = pair.select(merkle.changed_paragraphs(F.col("a"), F.col("b")).alias("p")).first().p
    assert [tuple(p) for p in places] == [(0, 1)]
    near = docs.where("doc_id in (0, 2)").agg(F.min(merkle.fingerprint(F.col("text"))).alias("a"), F.max(merkle.fingerprint(F.col("text"))).alias("b"))
    assert near.select(merkle.likeness(F.col("a"), F.col("b")).alias("x")).first().x > 0.8


def test_texts_on_both_sides_of_the_sentence_limit_are_alike(spark):
    text = " ".join(f"Sentence {i} is here." for i in range(merkle.FEW_SENTENCES))
    pair = spark.createDataFrame([(text, text.replace("3 is here.", "3 is here", 1))], "a string, b string")
    assert pair.select(merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))).alias("x")).first().x > 0.7


def test_repeated_lines_keep_their_first_place(spark, no_docs):
    line = "the quick brown fox jumps over the lazy dog and then sleeps under an old oak tree all day"
    rows = [(0, f"{line}\nshort\n---"), (1, f"short\n{line.replace('the quick', 'one quick')}\nother\n---"), (2, None), (3, ""), (4, line.upper())]
    texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("place", F.lit("x"))
    got = {r.doc_id: (r.text, r.n_removed) for r in fuzzy_lines.without_repeated_lines(texts).collect()}
    assert got == {0: (rows[0][1], 0), 1: ("other\n---", 2), 2: (None, 0), 3: ("", 0), 4: ("", 1)}
    assert fuzzy_lines.without_repeated_lines(no_docs).count() == 0


def test_lines_that_differ_inside_a_long_word_both_stay(spark):
    line = "Download the file at https://example.com/reports/2019.pdf now please"
    texts = spark.createDataFrame([(0, line), (1, line.replace("2019", "2020")), (2, line)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in fuzzy_lines.without_repeated_lines(texts).collect()} == {0: 0, 1: 0, 2: 1}


def test_repeated_lines_without_spaces_go_too(spark):
    line = "".join(chr(0x4E00 + i * i * 7 % 9000) for i in range(60))
    rows = [(0, f"{line}\nAll rights reserved"), (1, f"{line}\nall rights reserved\r"), (2, f"{line[:-1]}!")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in fuzzy_lines.without_repeated_lines(texts).collect()} == {0: 0, 1: 2, 2: 1}


def test_near_copies_of_a_line_are_found_among_unlike_lines_with_a_common_phrase(spark, monkeypatch):
    # Made-up lines: one long phrase in all of them, and an ending that only two share.
    monkeypatch.setattr(fuzzy_lines, "_BLOCK_CHARACTERS", 2000)
    phrase = " ".join(f"common{i * i}" for i in range(20))
    endings = [" ".join(f"own{i}word{j}" for j in range(12)) for i in range(40)]
    rows = [(i, f"{phrase} {endings[i % 40]}{'.' * (i // 40)}") for i in range(80)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in fuzzy_lines.without_repeated_lines(texts).collect()} == {i: i // 40 for i in range(80)}


def test_near_copies_in_a_block_give_fewer_links_than_lines(spark):
    # Made-up lines: 60 near copies, any two of which are alike, and one other line.
    line = " ".join(f"word{i * i}" for i in range(60))
    lines = [(i, f"{line} ending {i}") for i in range(60)] + [(60, line[::-1])]
    texts = spark.createDataFrame(lines, "content long, line string")
    links = fuzzy_lines._compared(texts.select("content", F.lit(1).cast("long").alias("block")), texts, 0.8).collect()
    assert len(links) == 59
    assert {x for link in links for x in link} == set(range(60))


def test_page_text_leaves_out_everything_around_the_article():
    page = (
        "<html><head><title>T</title></head><body><nav><a href=a>Home</a></nav><div class='ad'>Buy now</div>"
        "<article><h1>Title &amp; more</h1><p>First   <b>bold</b>ly.<p>Second<br>line.</article>"
        "<div id=comments><p>I agree with it</div><script>x='</p>'</script><footer>(c)</footer></body></html>"
    )
    assert html_text.main_text(page) == "Title & more First boldly. Second line."
    assert html_text.main_text("") == "" and html_text.main_text("<nav>only</nav>") == ""


def test_page_text_keeps_articles_whose_classes_only_contain_a_listed_word():
    article = "<p>First paragraph of the article.</p><p><a href=b>A linked paragraph.</a></p><p>Last paragraph, with more words.</p>"
    want = "First paragraph of the article. A linked paragraph. Last paragraph, with more words."
    for name in ("content has-sidebar", "container no-sidebar", "post category-social", "widget"):
        assert html_text.main_text(f"<div class='{name}'>{article}</div><div class='site-footer'>About us</div>") == want
    assert html_text.main_text(f"<div class=ad>{'Buy now. ' * 50}</div><article><h1>Short</h1></article>") == "Short"


def test_secret_findings_are_sorted_by_held_out_labels(spark, no_docs):
    # Invented values; none is a real credential.
    rows = [(i, f"token = \"{i * 7919:08x}{i * 104729:08x}{i * 1299709:08x}\" and", 1) for i in range(1, 80)]
    rows += [(i, f"order {10**15 + i * 7919} of", 0) for i in range(100, 180)] + [(200, None, 0), (201, "", 0)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, secret int")
    found = secrets.findings(texts).join(texts.select("doc_id", "secret"), "doc_id")
    assert found.count() == 159
    forest = secrets.train(found.where("doc_id % 3 <> 0"), trees=5, depth=3)
    scored = secrets.secret_findings(found.where("doc_id % 3 = 0"), forest).collect()
    assert all((r.probability >= secrets.REPORT_FROM) == (r.secret == 1) for r in scored)
    empty = secrets.findings(no_docs)
    assert secrets.train(empty.withColumn("secret", F.lit(1))) is None and secrets.secret_findings(empty, None).count() == 0


def test_secret_candidates_end_at_an_assignment_sign(spark):
    # Invented values; none is a real credential.
    value = "0123456789abcdef" * 2
    said = [f"API_KEY={value}", f"MY_LONG_SERVICE_TOKEN_2='{value}'", "password: hunterhunter", f"secret = {value}==", "an ordinary sentence"]
    texts = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.with_features(secrets.findings(texts)).collect()}
    assert {i: r.candidate for i, r in found.items()} == {0: value, 1: value, 2: "hunterhunter", 3: f"{value}=="}
    assert all(r.named_before == r.assigned == 1 for r in found.values())


def test_benchmark_passages_with_replaced_words(spark):
    words = [f"term{i}" for i in range(10)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    changed = [" ".join("other" if i in at else w for i, w in enumerate(words)) for at in ((), (0,), (4,), (9,), (2, 7))]
    texts = spark.createDataFrame(list(enumerate(changed)), "doc_id long, text string").coalesce(5)
    for most, want in ((0, {0}), (1, {0, 1, 2, 3}), (2, {0, 1, 2, 3, 4})):
        rows = [decontamination.with_benchmark_hits(texts.where(F.col("doc_id") == i), items, changed_words=most).first() for i in range(5)]
        assert {r.doc_id for r in rows if r.item_ids == [1]} == want


def test_small_edits_of_short_lines_are_found(spark):
    """Lines of 80 to 200 characters with one letter changed, next to unlike lines; all made up."""
    rng = np.random.default_rng(8)
    letters = list("abcdefghijklmnopqrstuvwxyz     ")
    lines = ["x" + "".join(rng.choice(letters, rng.integers(80, 200))) + "x" for _ in range(400)]
    edited = []
    for line in lines:
        at = int(rng.integers(1, len(line) - 1))
        edited.append(line[:at] + "é" + line[at + 1 :])
    texts = spark.createDataFrame([(0, "\n".join(lines)), (1, "\n".join(edited))], "doc_id long, text string")
    removed = {r.doc_id: r.n_removed for r in fuzzy_lines.without_repeated_lines(texts).collect()}
    assert removed[0] == 0
    assert removed[1] >= 0.9 * len(lines)
