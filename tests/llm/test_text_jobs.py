"""The text operators on small made-up rows, against brute force or exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import archive, chat, components, decontaminate, language, likelihood, main_text, overlap, packing, token_files, vectors, words
from panelcast.sources.storage import run_dir

DOCS = "doc_id long, text string, lang string, component_id string"


def made_up(rng: random.Random, n: int, letters: str = "etaoinshr") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, "extra") for i, t in enumerate(texts)], DOCS)


def test_words_are_hashed_alike_wherever_they_stand():
    hashes, at = words.words(pa.array(["Ab c", None, "", " x\n\nAB ", "x" * 600_000 + " ab"]))
    assert at.tolist() == [0, 2, 2, 2, 4, 6]
    assert hashes[0] == hashes[3] == hashes[5] != hashes[1]


@pytest.mark.parametrize("size,over", [(3, 90), (5, 80)])
def test_shingle_groups_equal_brute_force(spark, size, over):
    rng = random.Random(size)
    base = [made_up(rng, 80) for _ in range(12)]
    texts = [None, "", "one two", "One TWO", made_up(rng, 5000)]
    for b in base:
        for _ in range(9):
            w = b.split()
            for _ in range(rng.randint(0, 4)):
                w[rng.randrange(len(w))] = made_up(rng, 1)
            texts.append(" ".join(w))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= over * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = overlap.overlap_groups(frame(spark, texts), size, over).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r[0]: r[1] for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    x = [list(map(float, centres[i % 6] + rng.normal(size=16) * 0.25)) for i in range(90)]
    rows = [(i, v, i % 2) for i, v in enumerate(x)] + [(90, x[0], 0), (91, None, 0), (92, [0.0] * 16, 0), (93, [float("nan")] * 16, 0), (94, x[0], None)]
    n, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for i, a, k in rows[:91]:
        for j, b, m in rows[:91]:
            if i != j and k == m and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                n[i] += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {g: new if c == old else c for g, c in group.items()}
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), tile=16).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {i: (n[i], group[i]) for i in n}
    assert sum(n.values()) > 0


def test_archive_round_trip(spark):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é" * 50]
    pages = spark.createDataFrame([(i, f"http://x.test/{i}", h, "extra") for i, h in enumerate(html)], "page_id long, url string, html string, content string")
    folder = run_dir(spark, "test-archive")
    archive.write_archive(pages, folder)
    got = {r["page_id"]: r for r in archive.read_archive(spark, folder).collect()}
    for i, h in enumerate(html):
        body = (h or "").encode()
        assert bytes(got[i]["payload"]) == body and got[i]["intact"]
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert bytes(got[i]["record"]).startswith(b"WARC/1.1\r\n")
    assert [got[i]["refers_to"] for i in range(5)] == [1, None, 3, None, None]


def test_archived_pages_put_every_record_together(spark, monkeypatch):
    folder = run_dir(spark, "test-pages")
    pages = spark.createDataFrame([(i, f"http://é.test/{i}", h) for i, h in enumerate(["<p>é</p>", "<p>é</p>", None])], "page_id long, url string, html string")
    pages.write.parquet(f"{folder}/pages.parquet")
    assert sorted(r["payload_bytes"] for r in archive.archived_pages(spark, folder).collect()) == [0, 9, 9]
    # Made up for this test: a header whose length in characters is not its length in bytes.
    monkeypatch.setattr(archive, "HTTP", archive.HTTP.replace("OK", "é"))
    with pytest.raises(Exception, match="record's length"):
        archive.archived_pages(spark, folder).collect()


def test_token_files_round_trip(spark, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = ["The cat, it's HERE.", None, "", "a\n\nb  c  d", "x" * 3000]
    folder = run_dir(spark, "test-tokens")
    got = token_files.read_token_files(token_files.write_token_files(frame(spark, texts), folder, path, 1, True), folder).collect()
    plain, start, want = Tokenizer.from_file(path), 0, {}
    for i, t in enumerate(texts):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in got} == want


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_packing_keeps_every_capacity(score):
    lengths = np.sort(np.random.default_rng(1).integers(1, 65, 500))[::-1]
    number, offset = packing.best_fit(lengths, 64, 4, 2500 + 64 * 64 // 2, score=score)
    for k in np.unique(number):
        own = np.sort(offset[number == k])
        size = lengths[number == k][np.argsort(offset[number == k])]
        assert size.sum() <= 64 and len(size) <= 4 and (size ** 2).sum() <= 2500 + 64 * 64 // 2
        assert own.tolist() == (np.cumsum(size) - size).tolist()


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    rng = random.Random(5)
    items = [made_up(rng, n) for n in (4, 12, 30, 58, 300)]
    edited = items[3].split()
    edited[20] = "changed"
    texts = [None, "", made_up(rng, 400), *(made_up(rng, 33) + " " + t + " " + made_up(rng, 9) for t in (*items, " ".join(edited)))]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = {(r[0], r[1]) for r in decontaminate.find_leaks(frame(spark, texts), bench).collect()}
    assert found == {(3, 0), (4, 1), (5, 2), (6, 3), (7, 4), (8, 3)}
    assert {r["doc_id"] for r in decontaminate.without_leaks(frame(spark, texts), bench).collect()} == {0, 1, 2}


def test_long_items_are_found_with_a_rewritten_middle():
    rng = random.Random(6)
    items = [made_up(rng, 2000).split() for _ in range(10)]
    search = decontaminate.ItemSearch(list(range(10)), [" ".join(i) for i in items])
    copies = [" ".join(i[:900] + made_up(rng, 200).split() + i[1100:]) for i in items]
    assert [(r, k) for r, k, _ in search.search(pa.array(copies))] == [(i, i) for i in range(10)]
    hashes, at = words.words(pa.array(copies[:1])), np.arange(0, 1700, 4)
    short = decontaminate.fingerprints(decontaminate.bit_sums(hashes[0]), at, 240)
    assert np.array_equal(decontaminate.long_fingerprints(hashes[0], at, 240), short)


def test_languages_on_held_out_texts(spark):
    rng = random.Random(7)
    letters = {"xa": "aeioukmn", "xb": "bdghlrstaeo"}  # two made-up languages
    train = [(i, made_up(rng, 60, letters[l]), l, "") for i, l in enumerate(["xa", "xb"] * 60)]
    models = language.fit_languages(spark.createDataFrame(train, DOCS))
    texts = [made_up(rng, 20, letters["xa"]), made_up(rng, 20, letters["xb"]), None, "123 !", "щщщ жжж ыыы " * 20]
    got = {r["doc_id"]: r for r in language.identify(frame(spark, texts), models).collect()}
    assert [got[i]["lang_pred"] for i in range(4)] == ["xa", "xb", "und", "und"]
    assert [got[i]["rejected"] for i in range(5)] == [False, False, True, True, True]
    assert language.identify(frame(spark, texts), []).where("lang_pred != 'und'").isEmpty()


def test_lattice_sums_over_all_segmentations():
    pieces, counts = ["▁a", "▁ab", "▁", "a", "b", "ab"], [3, 1, 1, 2, 1, 1]
    own = likelihood.Lattice(pieces, counts, stop=0.4, rare=1e-12)
    first, later = {"a": 3 / 5, "ab": 1 / 5, "": 1 / 5}, {"a": 2 / 4, "b": 1 / 4, "ab": 1 / 4}

    def total(word):
        def rest(w):
            return 0.4 if not w else sum(0.6 * p * rest(w[len(k):]) for k, p in later.items() if w.startswith(k))
        return sum(p * rest(word[len(k):]) for k, p in first.items() if word.startswith(k))

    assert 10 ** own.score(["ab", "a", "aab"])[:, 0] == pytest.approx([total("ab"), total("a"), total("aab")], rel=1e-6)


def test_expected_pieces_over_all_segmentations():
    own = likelihood.Lattice(["▁a", "▁ab", "▁", "a", "b", "ab"], [3, 1, 1, 2, 1, 1], stop=0.4, rare=1e-12)
    # "ab" is ▁ab, ▁a b, ▁ ab or ▁ a b.
    ways = {(1,): 1 / 5 * 0.4, (0, 4): 3 / 5 * 0.6 / 4 * 0.4, (2, 5): 1 / 5 * 0.6 / 4 * 0.4, (2, 3, 4): 1 / 5 * 0.6 * 2 / 4 * 0.6 / 4 * 0.4}
    uses, every = own.expected_uses(["ab"])
    total = sum(ways.values())
    assert uses == pytest.approx([sum(w for p, w in ways.items() if i in p) / total for i in range(6)], abs=1e-6)
    assert every == pytest.approx(sum(len(p) * w for p, w in ways.items()) / total)


def test_pieces_of_any_length_count():
    own = likelihood.Lattice(["▁", "▁internationally", "internationally", "a"], [1, 1, 1, 1], stop=0.4, rare=1e-12)
    assert 10 ** own.score(["internationally"])[0, 0] == pytest.approx(0.5 * 0.4 + 0.5 * 0.6 * 0.5 * 0.4, rel=1e-6)


def test_every_training_text_shapes_the_pieces(spark, tokenizers):
    from pyspark.sql import functions as F

    rng = random.Random(4)
    few = frame(spark, [made_up(rng, 30) for _ in range(60)]).select("doc_id", "text", F.lit(1).alias("class"))
    many = spark.range(100, 9100).selectExpr("id doc_id", "'the same text' text", "0 class")
    path, unseen = os.path.join(tokenizers, "piece_bpe_32k.model"), made_up(rng, 50).split()
    alone, beside = (likelihood.fit_lattice(docs, 2, path, rounds=2).score(unseen) for docs in (few, few.unionByName(many)))
    assert beside[:, 1] == pytest.approx(alone[:, 1], rel=1e-9)


def test_likelihoods_of_two_kinds_of_text(spark, tokenizers):
    from pyspark.sql import functions as F

    rng = random.Random(9)
    letters = {"xa": "aeioukmn", "xb": "bdghlrstaeo"}  # two made-up languages
    rows = [(i, made_up(rng, 80, letters[k]), k, "extra") for i, k in enumerate(["xa", "xb"] * 40)] + [(80, None, None, None), (81, "", "xa", None)]
    docs = spark.createDataFrame(rows, DOCS)
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    learn = F.col("doc_id") % 4 < 2
    got = {r["doc_id"]: r for r in likelihood.score_documents(docs, learn, path, F.col("lang")).collect()}
    tokens = [w for i, t, *_ in rows if i % 4 < 2 for w in [*(t or "").split(), None]]
    n, v = len(tokens), len(set(tokens))
    for i, t, *_ in rows:
        own = [*(t or "").split(), None]
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in tokens for w in own), n)
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((tokens.count(w) + 1) / (n + v + 1)) for w in own))
    plain = {r["doc_id"]: r["score"] for r in likelihood.score_documents(docs, learn, path).collect()}
    new = [i for i in range(80) if i % 4 >= 2]
    assert sum(got[i]["score"] for i in new) > sum(plain[i] for i in new)
    assert all(r["score"] < 0 for r in likelihood.score_documents(docs, F.lit(False), path, F.col("lang")).collect())
    assert likelihood.score_documents(docs.limit(0), learn, path).count() == 0


def test_main_text_leaves_furniture_out():
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy now</div><article><h1>T&amp;C</h1>"
            "<p>One<b>two</b>\n three<p>Four</article><div id='comments'><p>Nice one</p></div><script>'</p>'</script><footer>(c)</footer>")
    blocks = main_text.page_blocks(page)
    kept = main_text.choose(main_text.labelled_tree(), main_text.features(blocks))
    assert [b[0] for b, k in zip(blocks, kept) if k] == ["T&C", "Onetwo three", "Four"]


def test_chat_roles(spark):
    # Made-up turns.
    lines, before = [], None
    for i in range(30):
        for role, name in (("user", "Human"), ("assistant", "AI")):
            for opens, text in ((True, f"{name}: made up line {i}"), (False, "and more of it")):
                lines.append((text, role, opens, before))
                before = f"{role}/{str(opens).lower()}"
        before = None
    model = chat.fit_roles(spark.createDataFrame(lines, "line string, role string, opens boolean, before string"))
    assert chat.parse_turns(model, "User: hi\nthere\nBot: hello") == [("user", "hi\nthere"), ("assistant", "hello")]
    assert chat.parse_turns(model, "") == []


PROSE = f"<h1>A title here</h1><p>{'word ' * 60}</p><p>Two words</p><p>{'more ' * 45}</p>"
AROUND = "<body><nav><a href=x>Home</a> <a href=y>News</a></nav>{}<footer>(c) 2020</footer>"


def main_text_of(page: str) -> str:
    blocks = main_text.page_blocks(page)
    return " ".join(b[0] for b, k in zip(blocks, main_text.choose(main_text.labelled_tree(), main_text.features(blocks))) if k)


@pytest.mark.parametrize("wrapped", [
    '<div class="layout no-sidebar"><article>{}</article></div>', '<div class="elementor-widget"><article>{}</article></div>',
    "<form><article>{}</article></form>", '<article id="post-social-media-ban">{}</article>', "<div><div>{}</div></div>"])
def test_text_in_any_layout_is_kept_whole(wrapped):
    words = PROSE.replace("<h1>", "").replace("</h1>", " ").replace("<p>", "").replace("</p>", " ").split()
    assert main_text_of(AROUND.format(wrapped.format(PROSE))).split() == words


def test_long_comments_stay_out():
    assert main_text_of(AROUND.format(f"<article><p>Short text.</p></article><div id=comments>{PROSE}</div>")) == "Short text."


@pytest.mark.parametrize("broken", ["<!--x ", "<a <b ", '<a href="', "<div></x>", "<p>", "<!", "<?x ", "<![CDATA[", "<script></x "])
def test_broken_pages_take_time_in_proportion(broken):
    # Deliberately broken markup, made up for this test.
    start = time.process_time()
    main_text.page_blocks(broken * (300_000 // len(broken)))
    assert time.process_time() - start < 10


def test_chat_text_stays_as_it_is(spark):
    # Made-up turns; one answer is code, another quotes a quiz.
    lines, before = [], None
    for i in range(40):
        for role, name in (("user", "Human"), ("assistant", "AI")):
            for opens, text in ((True, f"{name}: made up line {i}"), (False, "and more of it"), (False, "")):
                lines.append((text, role, opens, before))
                before = f"{role}/{str(opens).lower()}"
        before = None
    model = chat.fit_roles(spark.createDataFrame(lines, "line string, role string, opens boolean, before string"))
    code = "def f(x):\n    if x:\n        return 1\n    return 0"
    quiz = "Here is one.\nQuestion: What is 2 + 2?\nAnswer: 4"
    text = f"Human: write code\nAI: {code}\nHuman: and a quiz\nAI: {quiz}"
    assert chat.parse_turns(model, text) == [("user", "write code"), ("assistant", code), ("user", "and a quiz"), ("assistant", quiz)]
