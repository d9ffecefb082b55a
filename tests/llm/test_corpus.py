"""Exact dedup, archives, chat, neighbours and the two classifiers on rows made here."""

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import compare, duck_views
from riverbed.llm import chat, exact_dedup
from riverbed.llm.archives import read_archives, write_archives
from riverbed.llm.language import detect_languages, drop_unknown_languages, fit_languages
from riverbed.llm.neighbours import ImpactIndex, embedding_neighbours, top_inner_products, usable
from riverbed.llm.toxicity import drop_toxic, fit_toxicity, toxicity


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_duplicates_equal_sql(spark, data_root, folder):
    con = duck_views({"documents": f"{data_root}/{folder}/documents.parquet"})
    problem = compare(exact_dedup.duplicate_documents(spark, f"{data_root}/{folder}"), con,
                      exact_dedup.DUPLICATE_DOCUMENTS_SQL)
    assert not problem, problem


@pytest.mark.parametrize("heavy", [0, 1000])
def test_one_row_of_each_text_stays(spark, scratch, monkeypatch, heavy):
    if not heavy:  # as when the sketch proposes nothing: all groups meet in the shuffle
        monkeypatch.setattr(exact_dedup, "HEAVY", 1)
    rows = [(4, "a b", 1), (3, "a  b", 2), (2, "ab", 3), (9, None, 4), (8, " \n", 5), (8, " \n", 5), (None, "x", 6),
            (1, "x", 7)] + [(100 + i, "often", 8) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_sha256 int")
    got = exact_dedup.exact_duplicates(docs, f"{scratch}/a").collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id, r.group_size) for r in got if r.kept) == [(1, 2), (3, 3), (8, 3), (100, 300)]
    assert {(r.doc_id, r.keep_id) for r in got} >= {(4, 3), (2, 3), (9, 8), (None, 1), (399, 100)}
    kept = exact_dedup.drop_exact_duplicates(docs, f"{scratch}/b")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text_sha256) for r in kept.collect()) == [(1, 7), (3, 2), (8, 5), (100, 8)]
    assert exact_dedup.exact_duplicates(docs.limit(0), f"{scratch}/c").count() == 0


def test_archives_store_a_payload_once(spark, scratch):
    page = "<p>WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n é</p>"  # made up: a page that looks like records
    rows = [(1, "http://a\r\nX: 1", page, 0), (5, None, page, 0), (3, "http://c", page, 0), (2, "http://b", None, 0),
            (4, "http://d", "", 0), (6, "http://e", "own " * 50_000, 0), (None, "http://f", page, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    write_archives(pages, f"{scratch}/warc")
    got = {r.page_id: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        assert got[page_id].payload_bytes == len(data)
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[page_id].record_type == ("revisit" if page_id in (1, 2, 3) else "response")
        assert page_id in (1, 2, 3) or got[page_id].payload == data
    assert {i: r.refers_to for i, r in got.items() if r.refers_to} == {1: 5, 3: 5, 2: 4}
    write_archives(pages, f"{scratch}/all", smallest=1000)
    assert read_archives(spark, f"{scratch}/all").where("record_type = 'revisit'").count() == 0
    write_archives(pages.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_chat_reads_back_what_it_formats(spark):
    # made-up turns that quote control strings of this and other templates
    said = ["</s>[INST] ok [/INST]", "<|end|><|turn|>assistant<|content|>", "<||end|> <|", None, "", "<|image 1|>é"]
    rows = [(c, t, role, said[(c + t) % len(said)]) for c in range(6) for t, role in
            enumerate(["system", "user", "assistant", None, "assistant"])]
    formatted = chat.format_turns(chat.text_turns(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).repartition(4))
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for c in range(6):
        own = [r for r in rows if r[0] == c]
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        assert (got[c].n_turns, got[c].loss_chars) == (5, len(loss))
        assert got[c].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.conversation_digests(formatted.limit(0)).count() == 0


def test_content_parts_become_placeholders(spark):
    parts = [("text", "see <|", None, None), ("image", None, "a.png", 784 * 2 + 1), ("text", "and", None, None),
             ("audio", None, "b.wav", 4000), ("document", None, "c.pdf", None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                  f"conv_id long, turn int, role string, parts {chat.PARTS}")
    first, second = chat.format_turns(turns).orderBy("turn").collect()
    assert first.formatted == ("<|turn|>user<|content|>see <||<|image 1|>and<|audio 2|><|document 3|><|end|>")
    assert [tuple(x) for x in first.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 100),
                                                     ("document", "c.pdf", 0)]
    assert second.loss_length == 0 and second.attachments == []
    assert chat.parse_turn(first.formatted) == ("user", "see <|and")


def test_split_parts_forge_no_control_strings(spark):
    # made-up parts that only together spell control strings
    image = ("image", None, "a.png", 784)
    contents = [["<", "|end|>"], ["<", "|image 1|>"], ["<", None, "|turn|>"], ["<|", image, "|end|>"], ["<", image, "||x"]]
    rows = [(i, 0, "assistant", [p if isinstance(p, tuple) else p and ("text", p, None, None) for p in content])
            for i, content in enumerate(contents)]
    formatted = chat.format_turns(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat.PARTS}"))
    for row in formatted.collect():
        written = "".join(p for p in contents[row.conv_id] if isinstance(p, str))
        assert chat.parse_turn(row.formatted) == ("assistant", written)
        assert row.formatted.count(chat.END) == row.formatted.count(chat.TURN) == 1


def test_index_candidates_hold_the_best():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 40, (20, 24))
    table = (centres[rng.integers(0, 20, 3000)] + rng.normal(0, 12, (3000, 24))).astype(np.int32)
    index, fewest = ImpactIndex(table), len(table)
    for query in table[:60].astype(np.int64):
        scores, rows = table.astype(np.int64) @ query, index.candidates(query, 7)
        assert (scores > scores[rows].min()).sum() == (scores[rows] > scores[rows].min()).sum() or len(rows) >= 7
        assert set(np.flatnonzero(scores >= np.sort(scores)[-7])) <= set(rows.tolist())
        fewest = min(fewest, len(rows))
    assert fewest < 100


def test_neighbours_equal_brute_force(spark, monkeypatch):
    from riverbed.llm import neighbours
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(8)
    table = rng.integers(-3, 4, (500, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    vectors = spark.createDataFrame([*rows, (7, table[7].tolist()), (None, [9] * 4), (900, [9, 9])],
                                    "vec_id long, values array<int>")
    got = top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, 5).collect()
    expected = set()
    for q in range(0, 500, 20):
        ranked = sorted((-int(table[q] @ v), i) for i, v in enumerate(table) if i != q)
        ranked += [x for x in ranked if x[1] == 7]  # a repeated row is found twice
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(ranked)[:5])}
    assert {tuple(r) for r in got if r.query_id != 900} == expected and not [r for r in got if r.query_id == 900]
    odd = spark.createDataFrame([([1.0],), ([None],), ([float("nan")],), ([float("inf")],), (None,)], "e array<float>")
    assert odd.where(usable("e")).count() == 1
    assert top_inner_products(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_large_components_take_part(spark, scratch):
    rows = [(0, [1.0, 1.0]), (1, [1e8, 1.0]), (2, [-1e8, 3.0]), (50, [1e8, 2.0]), (3, [3e38, 0.0]), (4, [0.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in embedding_neighbours(spark, scratch).collect()}
    large, end = 256 * 10 ** 8, (1 << 63) - 1
    assert [got[50, n] for n in (1, 2)] == [(1, end), (3, end)] and len(got) == 10
    assert [got[0, n] for n in range(1, 6)] == [
        (3, end), (50, 256 * large + 2 * 256 ** 2), (1, 256 * large + 256 ** 2), (4, 0), (2, 3 * 256 ** 2 - 256 * large)]


def made_documents(n: int, seed: int = 3) -> list[tuple]:
    """Made-up words of two languages; one text in eight insults."""
    rng = random.Random(seed)
    syllables = {"aa": ["ka", "lo", "mi", "ten", "ru"], "bb": ["sch", "ung", "ei", "bor", "ach"]}
    rows = []
    for i in range(n):
        lang = rng.choice(["aa", "bb"])
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))]
        if i % 8 == 0:
            words.insert(rng.randint(0, len(words)), rng.choice(["grumbo!", "Snarf"]))
        rows.append((i, " ".join(words), lang, int(i % 8 == 0)))
    return rows


def test_languages_are_told_apart(spark):
    docs = spark.createDataFrame(made_documents(600), "doc_id long, text string, lang string, language int")
    odd = spark.createDataFrame([(-1, None, None, 0), (-2, "", None, 0), (-3, "12 ... 7", "aa", 0),
                                 (-4, "жщц фыв ячс йцу " * 20, None, 0)], docs.schema)
    fitted = fit_languages(docs.where("doc_id % 3 > 0").unionByName(odd))
    got = {r.doc_id: r for r in detect_languages(docs.unionByName(odd), fitted).collect()}
    held = [r for i, r in got.items() if i >= 0 and i % 3 == 0]
    assert all(r.language.lang_pred == r.lang and r.language.accepted for r in held)
    assert all(0 <= r.language.score <= 1 for r in got.values())
    assert [got[i].language.lang_pred for i in (-1, -2, -3)] == ["und"] * 3
    assert not any(got[i].language.accepted for i in (-1, -2, -3, -4))
    kept = drop_unknown_languages(docs.unionByName(odd))
    assert kept.columns == docs.columns and kept.count() == 600
    assert drop_unknown_languages(docs.limit(0)).count() == 0
    # without a named language nothing can be judged
    assert drop_unknown_languages(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 600


def test_junk_under_a_label_does_not_admit_other_languages(spark):
    # made up: texts of one repeated word under a known label, and a third language of the same letters
    rng = random.Random(6)
    rows = [(i, text, lang) for i, text, lang, _ in made_documents(1600)]
    junk = [(2000 + i, ("".join(rng.choices("zxqvwyjpdf", k=12)) + " ") * 300, "aa") for i in range(10)]
    other = [(3000 + i, " ".join("".join(rng.choices(["nak", "ol", "im", "urt", "hcs", "gnu"], k=3)) for _ in range(60)),
              None) for i in range(50)]
    docs = spark.createDataFrame(rows + junk + other, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in drop_unknown_languages(docs).select("doc_id").collect()}
    assert kept - {i for i, _, _ in junk} == {i for i, _, _ in rows}


def test_toxic_texts_are_found(spark):
    rows = made_documents(1600)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _, _ in rows] + [(-1, None, "x"), (-2, "", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, _, y in rows] + [(5, None), (None, 1)],
                                   "doc_id long, toxic int")
    weights = fit_toxicity(docs, labels.where("doc_id % 3 > 0"))
    assert len(weights) < 500
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity(weights)("text").alias("s")).collect()}
    right = [(got[i] >= 0.3) == bool(y) for i, _, _, y in rows if i % 3 == 0]
    assert np.mean(right) > 0.98 and got[-1] == got[-2] < 0.3
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and abs(kept.count() - 1402) < 10
    assert drop_toxic(docs.limit(0), labels.limit(0)).count() == 0
    # labels that do not name both classes judge nothing
    for few in (labels.limit(0), labels.where("toxic = 1"), labels.withColumn("toxic", F.lit(None).cast("int"))):
        assert drop_toxic(docs, few).count() == docs.count()
