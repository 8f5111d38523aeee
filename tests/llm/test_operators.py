"""The text operators against plain restatements, on small texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopfloor.llm import bpe, line_chunks, line_quality, personal_data, simhash, suffix_dedup, templates, token_counts, toxicity, window_dedup

SCHEMA = "doc_id long, text string, source string, score double, ids int, n_cut int"


def plain_texts() -> list[str | None]:
    """Random words with shared passages, copies, repeated lines, and texts that are null, blank, short or long."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(20)]
    texts += [texts[3], f"{texts[4]} {passage} {texts[5]}", f"{passage}\n{texts[6]}", "w " * 400, "x" * 900 + " y"]
    return texts + [None, "", " \n\t ", "one", texts[3]]


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str]:
    return dict(enumerate(plain_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names clash with those of results."""
    return spark.createDataFrame([(k, t, None if k % 3 else "host", 0.5, 1, 2) for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(items, size, counts):
    gone = [False] * len(items)
    for i in range(len(items) - size + 1):
        if counts[tuple(items[i:i + size])] > 1:
            gone[i:i + size] = [True] * size
    return gone


def test_repeated_word_windows_are_cut(docs, texts, empty):
    words = {k: (t or "").split() for k, t in texts.items()}
    counts = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    for row in window_dedup.remove_repeated_windows(docs, 35).collect():
        gone = covered(words[row.doc_id], 35, counts)
        assert row.kept_text.split() == [w for w, g in zip(words[row.doc_id], gone) if not g]
        assert row.n_removed == sum(gone)
    assert window_dedup.remove_repeated_windows(empty).count() == 0


@pytest.mark.parametrize("block_bytes", [3 << 20, 500])
def test_repeated_byte_strings_are_cut(docs, texts, empty, block_bytes):
    data = {k: (t or "").encode() for k, t in texts.items()}
    counts = Counter(tuple(w[i:i + 200]) for w in data.values() for i in range(len(w) - 199))
    for row in suffix_dedup.remove_repeated_strings(docs, 200, block_bytes).collect():
        gone = covered(data[row.doc_id], 200, counts)
        assert bytes(row.kept) == bytes(b for b, g in zip(data[row.doc_id], gone) if not g)
        assert row.n_spans == sum(g and not before for g, before in zip(gone, [False, *gone]))
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


ENCODE_WORDS = """
import os
from shopfloor.llm import bpe
coder = bpe.WordCoder(bpe.read_definition())
before = len(os.listdir("/proc/self/task"))
coder.words([b"some words " * 5, bytes(str(list(range(2000))), "ascii")])
print(len(os.listdir("/proc/self/task")) - before)
"""


def test_encoding_starts_no_threads_beside_its_task():
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    assert subprocess.run([sys.executable, "-c", ENCODE_WORDS], env=env, capture_output=True, text=True, check=True).stdout == "0\n"


def test_encoding_and_counts_equal_the_library(docs, texts, tokenizer, empty):
    expected = {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}
    for row in bpe.encode_documents(docs).collect():
        assert row.ids == expected[row.doc_id]
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)
    for chunk, overlap in ((1 << 15, 512), (100, 2)):
        counted = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, chunk=chunk, overlap=overlap).collect()}
        assert counted == {k: (len((t or "").encode()), len(expected[k])) for k, t in texts.items()}
    assert bpe.encode_documents(empty).count() == token_counts.count_tokens(empty).count() == 0


@pytest.mark.parametrize("parts", [["a", "b"], list("thein'sTd!?é12"), ["a", "é", "́", "😀", "'s", "!", "<|endoftext|>"]])
def test_long_unsplit_text_is_joined_exactly(tokenizer, parts):
    rng, own = random.Random(1), bpe.load_tokenizer(bpe.read_definition())
    for _ in range(40):
        text = "".join(rng.choice(parts) for _ in range(rng.choice([40, 300, 700])))
        assert bpe.encode_long(own, text, leaf=rng.choice([16, 50])) == tokenizer.encode(text, add_special_tokens=False).ids


def components(prints: dict[int, int]) -> dict[int, int]:
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if ((x ^ y) & (2**64 - 1)).bit_count() <= 2 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_simhash_groups_equal_all_pairs(docs, texts, empty):
    groups = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {k: c for k, (_, c) in groups.items()} == components({k: p for k, (p, _) in groups.items()})
    assert all(groups[k][0] == 0 for k, t in texts.items() if not (t or "").split())
    assert simhash.near_duplicates(empty).count() == 0


def test_large_groups_of_near_fingerprints_stay_connected(spark):
    rng, prints = random.Random(2), set()
    for base in (rng.getrandbits(62) for _ in range(2)):
        prints |= {base ^ sum(1 << k for k in rng.sample(range(62), rng.randint(0, 3))) for _ in range(90)}
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    found = {r.vertex: r.component for r in simhash.connected_components(simhash.near_prints(frame)).collect()}
    assert {p: found.get(p, p) for p in prints} == components({p: p for p in prints})


def test_benchmark_items_with_other_numbers_are_found(spark, docs, empty):
    items = spark.createDataFrame([(1, "Last week Tom bought 5 apples and gave 3 of them to Anna before the market closed at 9 hours"), (2, "too short"), (3, None)],
                                  "item_id int, text string")
    asked = spark.createDataFrame([
        (1, "well. Last week Bob bought 7 apples and gave 4 of them to Eve before the market closed at 8 hours ok"),
        (2, "Last week we slept"), (3, None), (None, "Last week Tom bought 5 apples")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in templates.find_benchmark_items(asked, items).collect()] == [(1, 1)]
    assert templates.find_benchmark_items(docs, items).count() == templates.find_benchmark_items(empty, items).count() == 0
    assert templates.find_benchmark_items(docs, items.limit(0)).count() == 0


def test_each_occurrence_of_a_benchmark_item_is_judged_by_itself(spark):
    question = "A shop sold {} pens to each of the {} pupils on the first day and then sold {} pens to each of the {} pupils on the last day"
    items = spark.createDataFrame([(1, question.format(5, 8, 7, 9))], "item_id int, text string")
    changed = question.format(9, 5, 8, 7)
    asked = spark.createDataFrame([(1, question.format(5, 8, 7, 9)), (2, f"{question.format(5, 8, 7, 9)} or else {changed}"),
                                   (3, f"{changed} or {question.format(2, 9, 5, 1)}"), (4, "A shop sold 5 pens")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.window_share, r.slot_fit) for r in templates.find_benchmark_items(asked, items).collect()}
    assert found == {(k, 1): (1.0, 1.0) for k in (1, 2, 3)}


def test_benchmark_items_in_capitals_or_of_numbers_are_found(spark):
    story = "Last week Tom bought some apples and gave most of them to Anna before the market closed"
    items = spark.createDataFrame([(1, story), (2, "What is 12 + 30 * 4 - 7 / 3 ?")], "item_id int, text string")
    asked = spark.createDataFrame([(1, f"READ THIS!! {story.upper()}!! NOW"), (2, "well, what is 12 + 30 * 4 - 7 / 3 ?"),
                                   (3, "What is 11 + 20 * 5 - 8 / 2 ?")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in templates.find_benchmark_items(asked, items).collect()} == {(1, 1), (2, 2)}


def test_wording_that_many_items_share_is_no_leak(spark):
    instruction = "Read the following short story with care and then answer the question below in one word"
    own = lambda k: " ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26)}{chr(97 + n)}" for n in range(10))
    items = spark.createDataFrame([(k, f"{instruction} {own(k)}") for k in range(100)], "item_id int, text string")
    asked = spark.createDataFrame([(k, f"{instruction} and rest") for k in range(10)] + [(10, f"so {instruction} {own(7)}")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in templates.find_benchmark_items(asked, items).collect()] == [(10, 7)]


def line(k: int | str) -> str:
    return f"line {k} " + f"{k} of these words " * 3


def test_repeated_line_chunks_keep_their_first_copy(spark, docs, texts, empty):
    passage = "\n".join(line(k) for k in range(12))
    rows = [(1, passage), (2, f"new\nstart\n{passage}\nnew\nend"), (3, passage), (4, None), (5, "")]
    cut = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (cut[1].text, cut[3].text, cut[4].text, cut[5].text) == (passage, "", None, "")
    assert cut[2].n_cut == 1 and cut[2].text == "new\nstart\nnew\nend"
    same = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert same == texts and line_chunks.remove_repeated_chunks(empty).count() == 0


def test_short_repeated_passages_are_cut_to_their_edges(spark):
    a, b, c, d, k, m = map(line, "abcdkm")
    rows = [(1, f"{a}\n{b}\n{c}\n{d}"), (2, f"x\n{b}\n{c}\ny"), (3, f"v\n\n{b}\n\n{c}\n\nw"), (4, f"{b}\n\nv\n\n{d}"), (5, f"{k}\n{k}\n{k}"),
            (6, f"{m}\n{m}\n{m}\n{m}"), (7, f"\n\n{a}\n\n"), (8, f"\n\n{a}\n\n\n"), (9, "}\n}\nfirst"), (10, "}\n}\nsecond"),
            (None, f"p{k}\nq{k}"), (None, f"p{k}\nq{k}\nr")]
    cut = [(r.text, r.n_cut) for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert {c for c in cut if c[1]} >= {("x\ny", 1), ("v\n\nw", 1), (f"{m}\n{m}", 1)}
    assert {t for t, n in cut if not n} >= {rows[k][1] for k in (0, 3, 4, 6, 7, 8, 9)}
    assert sum("p" in t for t, _ in cut) == 1


def test_cut_passages_stand_elsewhere_as_a_whole(spark):
    a, b, c = map(line, "abc")
    rows = [(1, f"{a}\n{b}"), (2, f"{b}\n{c}"), (3, f"{a}\n{b}\n{c}")]
    cut = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cut == {1: rows[0][1], 2: rows[1][1], 3: c}

    rng = random.Random(9)
    known = [line(k) for k in range(40)]
    texts = [[rng.choice(known) if rng.random() < 0.2 else line(rng.random()) for _ in range(rng.randint(1, 12))] for _ in range(60)]
    for n in range(60):  # passages copied from earlier texts, of any length
        source, at = rng.choice(texts[:n] or [[]]), rng.randint(0, len(texts[n]))
        start = rng.randint(0, max(len(source) - 1, 0))
        texts[n][at:at] = source[start:start + rng.randint(1, 6)]
    table = spark.createDataFrame([(n, "\n".join(t), n) for n, t in enumerate(texts)], "doc_id long, text string, doc long")
    found = {n: set() for n in range(60)}
    for row in line_chunks.repeated_passages(table).collect():
        passage, own = texts[row.doc][row.first:row.last + 1], set(range(row.first, row.last + 1))
        earlier = [(n, k) for n in range(row.doc + 1) for k in range(len(texts[n]) - len(passage) + 1)
                   if texts[n][k:k + len(passage)] == passage and (n < row.doc or k + len(passage) <= row.first)]
        assert earlier and len(passage) > 1 and not own & found[row.doc]
        found[row.doc] |= own
    for n, text in enumerate(texts):  # of two repeated neighbours one may stay, where passages of different sources meet
        for k in range(len(text) - 1):
            if any(text[k:k + 2] == other[i:i + 2] for other in texts[:n] for i in range(len(other) - 1)):
                assert {k, k + 1} & found[n]


def test_quality_counts_and_frequent_lines(spark, docs, texts, empty):
    for row in line_quality.apply_rules(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        counts = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if counts[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    own = lambda k: " ".join("abcdefgh"[k] + "x" * n for n in range(60))  # digits don't tell lines apart
    notice = " ".join("notice" + "s" * n for n in range(80))
    rows = [(k, f"{own(k)}\n{notice}" if k < 5 else own(k), "host") for k in range(8)]
    found = {r.doc_id: r for r in line_quality.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_documents=3).collect()}
    assert [found[k].kept for k in range(8)] == [False] * 5 + [True] * 3 and found[0].text == own(0)
    assert line_quality.apply_rules(empty).count() == 0


def test_frequent_lines_are_a_share_of_the_documents_of_a_host(spark):
    own = lambda k: " ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26)}" + "x" * n for n in range(60))
    rows = [(k, f"{own(k)}\nsmall notice" if k < 10 else own(k), "small") for k in range(50)]
    rows += [(k, f"{own(k - 50)}\nrare line" if k < 85 else own(k - 50), "large") for k in range(50, 700)]
    found = {r.doc_id: r.text for r in line_quality.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0] == own(0) and found[50] == rows[50][1]


def test_documents_without_an_id_pass_the_pipeline(spark, tmp_path):
    text = lambda k: " ".join(f"{chr(97 + k)}{n}" for n in range(40))
    question = "which of the rivers in this country is longer than the one before"
    rows = [(1, text(0)), (1, text(0)), (2, text(0)), (None, text(0)), (None, text(1)), (None, text(1)), (1, text(2)), (None, f"so {question}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_dedup(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[4], rows[6], rows[7]], key=str)
    spark.createDataFrame([(1, question)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, corpus_pipeline.decontamination(spark, docs, str(tmp_path)).collect()), key=str) == sorted(rows[:7], key=str)


def test_stages_pass_other_columns_through(spark, tmp_path):
    rng = random.Random(7)
    calm, rude = [f"calm{chr(97 + k)}" for k in range(26)], ["grumblo", "grumbla"]  # invented words
    text = lambda bad: "\n".join(" ".join(rng.choices(calm, k=12) + rude * bad) for _ in range(4))
    question = "which of the rivers in this country is longer than the one before"
    passage = text(0)
    rows = {k: text(k < 90 and k % 3 == 0) for k in range(200)}
    rows |= {200: f"{text(0)}\n{passage}", 201: f"{passage}\n{text(0)}", 202: rows[100], 203: f"{text(0)}\nso {question}", 204: None, 205: ""}
    extra = {"doc": 1, "gone": 2, "mean": 3, "score": 4, "row_key": 5, "cuts": 6, "place": 7, "found": 8}
    docs = spark.createDataFrame([(k, t, len(t or ""), *extra.values()) for k, t in rows.items()],
                                 "doc_id long, text string, n_chars int, " + ", ".join(f"{c} int" for c in extra))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(90)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    toxic = {k for k in range(90) if k % 3 == 0}
    left = {0: set(rows) - toxic, 1: set(rows) - {202}, 2: set(rows) - {202, 205}, 3: set(rows) - {203}}
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and {r.doc_id for r in kept.select("doc_id").collect()} == left[k]
        assert kept.select(*extra).distinct().collect() == [tuple(extra.values())]
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        if k == 1:
            cut = {r.doc_id: r for r in kept.collect()}
            assert cut[201].text == rows[201][len(passage) + 1:] and cut[201].n_chars == len(cut[201].text) and cut[200].text == rows[200]
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} == set(rows) - toxic - {202, 203, 205}


def test_personal_data_is_placed_by_characters(spark, docs, empty):
    # invented addresses and numbers
    text = "é ann@example.org, 10.0.0.1 or 10.0.0.999; card 4111 1111 1111 1111 tel +49 (30) 1234-567"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "a" * 100_000), (4, "1" * 50_000)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans if s.base] for r in personal_data.find_personal_data(rows).collect()}
    assert found == {1: [("email", "ann@example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567")],
                     2: [], 3: [], 4: []}
    assert personal_data.find_personal_data(empty).count() == 0


def test_identifiers_in_groups_and_without_labels_are_found(spark):
    rng = random.Random(8)
    # invented identifiers among harmless numbers
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    real = [lambda: ("token = ", f"{rng.getrandbits(160):040x}"), lambda: ("account ", f"DE{digits(2)} {digits(4)} {digits(4)} {digits(4)} {digits(4)} {digits(2)}"),
            lambda: ("SSN ", f"{digits(3)}-{digits(2)}-{digits(4)}"), lambda: ("password: ", "".join(rng.choices("abcdefgh", k=10)))]
    plain = [lambda: ("in ", "1998"), lambda: ("about ", f"{rng.randint(1, 99)}"), lambda: ("pages ", "10"), lambda: ("at ", "3.5%")]
    rows, hidden = [], {}
    for k in range(300):
        before, match = rng.choice(real if k % 3 == 0 else plain)()
        rows.append((k, f"we saw {before}{match} there"))
        if k % 3 == 0:
            hidden[k] = match
    found = {r.doc_id: [text[s.start:s.end] for s in r.spans if not s.base]
             for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect() for text in (rows[r.doc_id][1],)}
    assert sum(match in found[k] for k, match in hidden.items()) >= 0.9 * len(hidden)
    assert not any(found[k] for k in found if k not in hidden)


def test_toxicity_ranks_held_out_texts(spark, docs, empty):
    rng = random.Random(4)
    calm, rude = ["river", "stone", "green", "walk", "morning", "table"], ["grumblo", "grumbla", "grumblix"]  # invented words
    rows = [(k, " ".join(rng.choices(calm, k=30) + (rng.choices(rude, k=2) if k % 4 == 0 else [])), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, table.where("doc_id < 300")).collect()}
    assert min(scores[k] for k in range(300, 400, 4)) > max(scores[k] for k in range(300, 400) if k % 4)
    assert {r.score for r in toxicity.score_toxicity(docs, table.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(empty, table).count() == 0


def test_toxic_evidence_outlasts_other_words_of_the_corpus(spark):
    counts = [("abcdefg", 7, 3.0, 0.0), ("abcdefh", 8, 0.0, 5.0)] + [
        (gram, 9 + k, 0.0, 0.0) for k, gram in enumerate(["cdefg", "cdefh", *(f"vwxy{k}" for k in range(1, 9))])]
    found = toxicity.differences(spark.createDataFrame(counts, "gram string, hash long, toxic double, ordinary double")).collect()
    assert len(found) == 2 and max(r.difference for r in found) > 0 > min(r.difference for r in found)


def test_n_grams_are_added_up_without_sorting_them(spark):
    counts = [("abcde", 7, 3.0, 0.0), ("abcdf", 8, 0.0, 5.0), ("abcde", 7, 1.0, 2.0)]
    total = toxicity.add_up(spark.createDataFrame(counts, "gram string, hash long, toxic double, ordinary double"))
    assert {(r.hash, r.gram, r.toxic, r.ordinary) for r in total.collect()} == {(7, "abcde", 4.0, 2.0), (8, "abcdf", 0.0, 5.0)}
    assert "Sort" not in total._jdf.queryExecution().executedPlan().toString()


def test_words_seen_before_give_no_more_short_n_grams():
    rows = lambda text, toxic: pa.record_batch([pa.array([text]), pa.array([toxic], pa.int32())], ["text", "toxic"])
    found = pa.Table.from_batches(toxicity.gather(iter([rows("Éa7 stone", None), rows("stone éa3", None), rows("stone", 1), rows("stone", 0)]))).to_pylist()
    padded = [toxicity.PAD.decode() + w + toxicity.END.decode() for w in ("éa0", "stone", "éa0")]
    grams = lambda text, n: [text[i - n:i] for i in range(toxicity.ORDER, len(text) + 1)]
    short, long = ([r for r in found if len(r["gram"]) == n] for n in (toxicity.SHARED, toxicity.ORDER))
    assert Counter(r["gram"] for r in short) == Counter(g for w in padded for g in grams(w, toxicity.SHARED))
    assert [(r["toxic"], r["ordinary"]) for r in long] == [(1, 0)] * 6 + [(0, 1)] * 6
    assert {r["gram"] for r in long} == set(grams(padded[1], toxicity.ORDER))


def test_control_characters_are_part_of_words_for_toxicity(spark):
    # made-up texts; the characters stand for what broken extraction leaves behind
    rows = [(k, f"green\x03stone {'grumblo' if k % 4 == 0 else 'river'} \x02walk\x03 {k}", int(k % 4 == 0)) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, table.where("doc_id < 150")).collect()}
    assert all((scores[k] >= 0.5) == (k % 4 == 0) for k in range(150, 200))


def test_toxicity_hears_long_stems(spark):
    rng = random.Random(6)
    ends = ["or", "en", "ica", "uto", "em", "ade", "irs", "oll"]
    # invented words: both stems have the same first letters, and only one is rude
    calm, rude = ["brandel", "stone", "green", "walk"], "brandok"
    rows = [(k, " ".join(w + rng.choice(ends) for w in rng.choices(calm, k=40) + [rude] * (k % 4 == 0)), int(k % 4 == 0)) for k in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in rows if k < 400], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    right = sum((scores[k] >= 0.5) == toxic for k, _, toxic in rows[400:])
    assert right >= 190
