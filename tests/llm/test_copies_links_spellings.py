"""Exact copies, token alignment and spelling variants against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest

from panelcast.llm import alignment, exact_copies, frequent, spelling
from panelcast.sources.storage import run_dir

DOCS = "doc_id long, text string, copies string, digest string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "own column", "another") for i, t in rows], DOCS)


def test_exact_groups_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "a", "A", "a ", "e\u0301", "\u00e9", "long " * 50_000] + ["copied"] * 400
    rows = [(i, rng.choice(texts[:9]) if i % 7 else t) for i, t in enumerate(texts)] + [(3, "a"), (3, "a")]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    expected = Counter((i, max(g), len(g), i == max(g), hashlib.sha256((t or "").encode()).hexdigest())
                       for i, t in rows for g in [groups[t or ""]])
    got = exact_copies.exact_groups(frame(spark, rows), run_dir(spark, "test"))
    assert Counter(map(tuple, got.collect())) == expected
    assert exact_copies.exact_groups(frame(spark, []), run_dir(spark, "test")).count() == 0


def test_overfull_buckets_split(spark):
    keys = spark.range(4000).selectExpr("xxhash64(id) hash", "1L copies", "100L bytes")
    buckets, bits, slots = exact_copies.directory(keys, 25_000)
    held = (keys.withColumn("slot", exact_copies._first_bits(bits)).join(slots, "slot")
            .groupBy("bucket").count().collect())
    assert buckets == 16 and sum(r["count"] for r in held) == 4000
    assert all(r["count"] <= 250 or r["bucket"]["depth"] == bits for r in held)
    assert len({r["bucket"]["depth"] for r in held}) > 1


def test_facts_reach_frequent_and_rare_keys(spark):
    rows = spark.range(50_000).selectExpr("id doc_id", "unhex(sha2(cast(if(id % 3 = 0, 0, id) as string), 256)) k")
    facts = rows.groupBy("k").count().withColumnRenamed("count", "copies")
    got = frequent.attach(rows.where("doc_id != 7").unionAll(spark.sql("select 7L, unhex(repeat('00', 32))")), facts, "k")
    assert got.where("copies is null").count() == 1
    assert got.where("doc_id % 3 = 0 and copies = 16667").count() == 16_667
    assert got.where("copies = 1").count() == 50_000 - 16_667 - 1


def test_a_text_of_every_kind_is_aligned(spark, tokenizers):
    import sentencepiece
    from tokenizers import Tokenizer

    paths = [os.path.join(tokenizers, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    one = Tokenizer.from_file(paths[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    letters = alignment._byte_letters()
    texts = [None, "", "a\r\nb;\r\n x", " \r x", "\n\n\n", "  two  spaces ", "\u2581x", "<s> <unk> <|endoftext|> <0x41>", "a\x00b",
             "\u65e5\u672c \u8a9e\u3000x\xa0 y", "a" * 3000, "=-" * 900, "\t\tif x:\r\n\t\t\treturn;\r\n", "\U0001f600 e.g. 1.5,2", "The cat sat.", "The cat sat.",
             "The cat sat on the mat, don't you see?", "word " * 20_000]
    counts, known = Counter(), {}
    for i, text in enumerate(texts):
        a, b = one.encode(" " + (text or ""), add_special_tokens=False).ids, two.encode(text or "")
        spell_a = [bytes(letters[c] for c in one.id_to_token(t)) for t in a]
        spell_b = [bytes([int(two.id_to_piece(t)[3:-1], 16)]) if two.is_byte(t) else two.id_to_piece(t).replace("\u2581", " ").encode() for t in b]
        if not text or not b"".join(spell_a) == b"".join(spell_b) == (" " + text).encode():
            continue
        groups, left, right = [([], [])], 0, 0
        a, b = a[::-1], b[::-1]
        while a or b:
            if left == right and groups[-1][0]:
                groups.append(([], []))
            if left <= right:
                groups[-1][0].append(a.pop())
                left += len(spell_a.pop(0))
            else:
                groups[-1][1].append(b.pop())
                right += len(spell_b.pop(0))
        links = Counter((x, y) for g, h in groups for x in g for y in h)
        counts.update(set(links))
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        known[i] = (groups, links, hashlib.sha256(written.encode()).hexdigest())
    top = defaultdict(int)
    for (x, _), n in counts.items():
        top[x] = max(top[x], n)
    expected = [(i, 0, 0, 0, 0, 0, 0, "") if i not in known else
                (i, sum(len(g) for g, _ in known[i][0]), sum(len(h) for _, h in known[i][0]), len(known[i][0]), sum(known[i][1].values()),
                 sum(n for p, n in known[i][1].items() if counts[p] == top[p[0]]), sum(n * counts[p] for p, n in known[i][1].items()), known[i][2])
                for i in range(len(texts))]
    got = alignment.aligned_documents(frame(spark, enumerate(texts)), *paths, run_dir(spark, "test"))
    assert sorted(map(tuple, got.collect())) == expected
    assert alignment.aligned_documents(frame(spark, []), *paths, run_dir(spark, "test")).count() == 0


def test_pivots_are_the_rarest_bigrams_apart():
    assert spelling.rarest_apart([(1, 3), (2, 4), (9, 1)]) == [(9, 1), (1, 3)]
    assert spelling.rarest_apart([(1, 0), (2, 1), (3, 2)]) == [(1, 0), (3, 2)]


@pytest.mark.parametrize("letters", ["ab", "abcd\u00e9"])
def test_variants_equal_brute_force(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choices(letters, k=rng.randint(4, 8))): rng.choice([1, 2, 30, 400, 9000]) for _ in range(250)}
    words |= {"a" * 12: 5, "a" * 13: 50, "a" * 14: 500}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    expected, form = {}, {}
    for w, n in words.items():
        others = sorted((-m, v) for v, m in words.items() if near(w, v))
        if others and -others[0][0] >= 10 * n:
            form[w] = others[0][1]
        expected[w] = len(others)
    got = spelling.variant_groups(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r["word"]: r["n_near"] for r in got} == expected and sum(expected.values()) > 0
    for r in got:
        root = r["word"]
        while root in form:
            root = form[root]
        assert (r["form"], r["root"], r["form_n"]) == (form.get(r["word"]), root, words.get(form.get(r["word"])))


def test_typos_are_made_by_document_and_word(spark):
    text = "Stra\u00dfen, \u00c4HNLICH \u00e4hnlich x\u00d7yzzyx short sevenly"
    expected = Counter()
    for doc in range(200):
        for run in ["stra\u00dfen", "\u00c4hnlich", "\u00e4hnlich", "x\u00d7yzzyx", "sevenly"]:
            h = zlib.crc32(f"{doc}:{run}".encode())
            if h % 31:
                expected[run] += 1
            elif len(run) > 7:
                expected[run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    got = spelling.spellings(frame(spark, [(i, text) for i in range(200)] + [(None, None), (5000, None)]), 7, 31)
    assert {r["word"]: r["n"] for r in got.collect()} == dict(expected)
    assert spelling.variant_groups(spelling.spellings(frame(spark, []), 7)).count() == 0


def test_lookup_keys_are_never_broadcast(spark):
    """Each word has a dozen keys on either side, which the size of a stored table of words doesn't show."""
    folder = run_dir(spark, "test")
    spark.createDataFrame([("spelling", 20), ("speling", 1)], "word string, n long").write.parquet(folder)
    near = spelling.near_words(spark.read.parquet(folder))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert near.count() == 2
