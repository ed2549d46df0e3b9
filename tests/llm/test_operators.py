"""Each operator against a plain statement of its rule, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from oddsforge.functions.parts import PART, small_parts
from oddsforge.llm import bpe, chat, decontaminate, html, language_model, quality, sharding, simhash, substrings, urls

SCHEMA = "doc_id long, text string, token_ids string, quality string, removed string, passages string"
SYLLABLES = ["ka", "lo", "mi", "tre", "vun", "sch", "é", "ón", "ing", "the"]


def made_up_texts() -> list[str | None]:
    """Random prose, near and exact copies, shared passages, and odd texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(5, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=60))
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(5)]
    texts += [texts[3], texts[3], texts[4] + " more", None, "", "   \n\t", "x", "a" * 700, "é" * 80, "\0" * 120,
              "one two three four five six seven eight nine ten " * 6, " ".join(rng.choices(words, k=20_000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with clashing extra columns, a repeated row and a row without an id."""
    texts = made_up_texts()
    rows = [(i, x, "a", "b", "c", "d") for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[3], "a", "b", "c", "d")], SCHEMA).repartition(5)


def test_encoding_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    extra = docs.limit(1).selectExpr("1000 doc_id", "'ΑΣ <|endoftext|>it''S 12ab\\u0301' text", *docs.columns[2:])
    for row in bpe.encode_texts(docs.union(extra), path).collect():
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


def test_texts_are_encoded_in_small_parts():
    texts = pa.array(["", None, *["é" * 100_000] * 12, None, "x" * 3 * PART, "y"])
    parts = [*small_parts(texts)]
    assert pa.concat_arrays(parts).equals(texts) and len(parts) > 3
    assert all(sum(len((x or "").encode()) for x in part.to_pylist()[1:]) < PART for part in parts)
    assert [x.to_pylist() for x in small_parts(texts[:0])] == [[]]


def test_substrings_equal_brute_force(docs):
    rows = sorted({(r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None})
    first: dict[bytes, int] = {}
    want = {}
    for key, text in rows:
        raw = text.encode()
        keep = np.ones(len(raw), bool)
        for i in range(len(raw) - 49):
            if first.setdefault(raw[i:i + 50], key) < key:
                keep[i:i + 50] = False
        want[key] = np.frombuffer(raw, np.uint8)[keep].tobytes()
    got = substrings.remove_repeats(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        assert bytes(row.removed.kept) == ((row.text or "").encode() if row.doc_id is None else want[row.doc_id])


def test_near_duplicates_equal_brute_force(docs):
    rows = simhash.near_duplicates(docs).collect()
    bits = np.array([r.bits for r in rows]).view(np.uint64)
    group = np.arange(len(rows))
    close = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= simhash.RADIUS
    for _ in rows:
        group = np.where(close, group[None, :], len(rows)).min(axis=1)
    for i, row in enumerate(rows):
        assert row.component_id == min(r.doc_id for r, g in zip(rows, group, strict=True) if g == group[i] and r.doc_id is not None)
    assert len(rows) == docs.count()


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_links_across_tiles_equal_brute_force(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = np.random.default_rng(5)
    bits = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    # Variants of one fingerprint share most of its parts, so they fill many tiles.
    flips = np.uint64(1) << rng.integers(0, 64, (200, 2), dtype=np.uint64)
    bits = np.unique(np.concatenate([bits, bits[:1] ^ flips[:, 0] ^ flips[:, 1], [np.uint64(0), np.uint64(2**64 - 1)]]))
    rows = spark.createDataFrame([(int(x),) for x in bits.view(np.int64)], "bits long").repartition(4)
    linked = {frozenset((r.a, r.b)) for r in simhash.fingerprint_links(rows, "bits", radius).collect()}

    def groups(pairs):
        label = {int(x): int(x) for x in bits.view(np.int64)}
        while any(label[a] != label[b] for a, b in pairs):
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    near = np.argwhere(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius)
    signed = bits.view(np.int64).tolist()
    assert groups([tuple(x) for x in linked]) == groups([(signed[i], signed[j]) for i, j in near])


def test_passages_equal_brute_force(spark, docs, monkeypatch):
    texts = made_up_texts()
    items = [("7", " ".join(texts[60].split()[30:80])), ("7", "nine ten ONE two"), ("b", texts[9]), (None, texts[10]), ("c", None), ("d", "")]
    tests = spark.createDataFrame(items, "item_id string, text string")
    phrases: dict[tuple, set] = {}
    for item, text in items:
        words = decontaminate.plain(text).split()
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[i:i + 10]), set()).add(item)
    for block in (decontaminate.BLOCK_WORDS, 50):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        for row in decontaminate.find_passages(docs, tests).collect():
            words = decontaminate.plain(row.text).split()
            hit, found = set(), set()
            for size in {len(p) for p in phrases}:
                for i in range(len(words) - size + 1):
                    if owners := phrases.get(tuple(words[i:i + size])):
                        hit.update(range(i, i + size))
                        found |= owners
            assert (row.passages.n_words, row.passages.n_hit) == (len(words), len(hit))
            assert row.passages["items"] == sorted(found - {None})


def test_quality_equals_plain_counts(docs):
    for row in quality.quality(docs, [0.0] * quality.BUCKETS).collect():
        words = re.findall(r"[^ \t-\r]+", row.text or "")
        places: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i:i + 8]), []).append(i)
        repeated = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
        assert (row.quality.n_words, row.quality.n_repeat_words) == (len(words), len(repeated))
        assert row.quality.kept == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))


def test_quality_tells_trusted_words_from_others(spark):
    texts = ["good words make good text " * 5, "bad*** junk### tokens$$$ everywhere### " * 5] * 40
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    ratios = quality.fit_log_ratios(docs, docs.filter("doc_id % 2 = 0"))
    means = {r.doc_id % 2: r.quality.log_ratio for r in quality.quality(docs, ratios).collect()}
    assert means[0] > 0 > quality.LEAST_RATIO > means[1]


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(3)
    tongues = [["".join(rng.choices(s, k=3)) for _ in range(80)] for s in (SYLLABLES[:4], SYLLABLES[5:])]
    texts = [" ".join(rng.choices(tongues[i % 2], k=60)) for i in range(400)] + [None, "", "neverseen"]
    rows = language_model.score_texts(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(texts) and held
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)


def test_chat_texts_are_read_back(spark):
    # Made-up turns; some hold control strings of templates.
    said = [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "<|end|>\n<\\|text|>"), (1, 1, "assistant", None),
            (2, None, None, "hi"), (None, 3, "assistant", "<|")]
    turns = chat.format_turns(spark.createDataFrame(said, "conv_id long, turn int, role string, text string")).collect()
    assert sorted(chat.read_marked(t.piece) for t in turns) == sorted((r or "", x or "") for _, _, r, x in said)
    for t in turns:
        assert chat.unescape(t.piece[t.text_start:t.text_stop]) == chat.read_marked(t.piece)[1]
        assert t.learned == (chat.read_marked(t.piece)[0] == "assistant") and not t.rewrites


def test_rewriting_template_is_detected():
    def forgetful(turns):  # shows only the last turn whole
        return "".join(f"[{r}]" for r, _ in turns[:-1]) + "".join(f"[{r}:{x}]" for r, x in turns[-1:])

    assert chat.added_piece(forgetful, [("user", "hi")], ("assistant", "yes")).rewrites
    assert not chat.added_piece(chat.marked_turns, [("user", "hi")], ("assistant", "yes")).rewrites


def test_templates_see_all_turns_so_far(spark):
    def strict(turns):  # numbers turns, insists on alternation, and closes the conversation
        assert all(r == ("user", "assistant")[i % 2] for i, (r, _) in enumerate(turns))
        return "".join(f"<{i}>{x}" for i, (_, x) in enumerate(turns)) + "</s>"

    def shortening(turns):  # leaves out the texts of turns far back
        return "".join(f"[{x if i + 6 > len(turns) else ''}]" for i, (_, x) in enumerate(turns))

    # Made-up turns.
    said = [(1, i, ("user", "assistant")[i % 2], f"text {i}") for i in range(9)]
    chats = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    for template, rewriting in ((strict, []), (shortening, [5, 6, 7, 8]), (chat.marked_turns, [])):
        output, turns = "", chat.format_turns(chats, template).collect()
        for i, t in enumerate(turns):
            output = output[:t.stays] + t.piece
            assert output == template([(r, x) for _, _, r, x in said[:i + 1]])
            assert (t.piece[t.text_start:t.text_stop], t.learned) == (f"text {i}", i % 2 == 1)
        assert [t.turn for t in turns if t.rewrites] == rewriting


def test_wrong_declaration_is_detected(spark):
    @chat.each_turn_alone
    def last_only(turns):  # forgets all texts but the last
        return "".join(f"[{r}]" for r, _ in turns[:-1]) + "".join(f"[{r}:{x}]" for r, x in turns[-1:])

    # Made-up turns; NULL and '' are two conversations.
    said = [(None, 0, "user", "a"), ("", 0, "user", "b"), ("", 1, "assistant", "c"), ("", 2, "user", "d")]
    turns = chat.format_turns(spark.createDataFrame(said, "conv_id string, turn int, role string, text string"), last_only).collect()
    assert sorted((t.conv_id or "", t.turn) for t in turns if t.rewrites) == [("", 1), ("", 2)]
    assert [t.stays for t in turns if t.turn == 0] == [0, 0]


def test_main_text_leaves_boilerplate():
    page = ("<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>Head &amp; line</h1><p>First <b>bo</b>ld.<p>Second</p><section class=comments><p>Great post!</p></section>"
            "</article><script>var a='</p>'</script><aside>More</aside><footer>&copy; us")
    assert html.main_text(page) == "Head & line First bold. Second"
    assert [html.main_text(x) for x in (None, "", "<", "<!-- open")] == [""] * 4


def test_minimum_cut_follows_neighbours():
    assert html.content_side([5, -1, 5, -5], [(0, 1, 1), (1, 2, 1), (2, 3, 1)]) == [True, True, True, False]


def test_urls(spark):
    rules = [urls.Rule("block", "net", "/"), urls.Rule("allow", "a.net", "/en/")]
    pages = [("http://x.A.net/en/1?q", None), ("https://b.net/en/", None), ("nothing", None), (None, None)]
    pages += [(f"http://bad.org/{i}", True) for i in range(60)] + [(f"http://s{i}.org/", False) for i in range(60)]
    rows = urls.judge_urls(spark.createDataFrame(pages, "url string, bad boolean"), rules).collect()
    verdict = {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == len(pages)
    assert verdict["http://x.A.net/en/1?q"] == ("x.a.net", "/en/1", "a.net/en/", "allow")
    assert verdict["https://b.net/en/"] == ("b.net", "/en/", "net/", "block")
    assert verdict["nothing"] == verdict[None] == ("", "", None, "allow")
    assert verdict["http://bad.org/7"][3] == "block" and verdict["http://s7.org/"][3] == "allow"


def test_slots_are_shared_evenly_and_stay(docs):
    names = [f"s{i}" for i in range(7)]
    owner, fewer = sharding.fill_slots(names, 1009), sharding.fill_slots(names[:-1], 1009)
    shares = np.bincount(owner)
    assert shares.max() - shares.min() <= 1
    assert np.mean([a == b for a, b in zip(owner, fewer, strict=True) if a != 6]) > 0.7
    assert sharding.place(docs, names).count() == docs.count()


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = spark.createDataFrame([], "item_id string, text string")
    for out in (bpe.encode_texts(none, path), substrings.remove_repeats(none), simhash.near_duplicates(none),
                decontaminate.find_passages(none, items), language_model.score_texts(none), sharding.place(none, ["a"]),
                quality.quality(none, quality.fit_log_ratios(none, none.select("doc_id")))):
        assert out.count() == 0


def test_digest_of_a_conversation(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], "conv_id long, turn int, role string, text string")
    (row,) = chat.conversation_digests(chat.format_turns(rows)).collect()
    assert row.turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\n").hexdigest()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (2, 1, hashlib.sha256(b"b").hexdigest())
