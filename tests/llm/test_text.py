"""Repetition, token counts, packing and languages against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from roastery.llm import language, packing, repetition, token_counts


def repeats(words, least):
    covered, longest = set(), 0
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            k = 0
            while j + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest = max(longest, k)
            if k >= least:
                covered |= {*range(i, i + k), *range(j, j + k)}
    return len(covered), longest


def test_repeats_match_comparison_of_all_positions():
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 40))) for _ in range(200)]
    texts += ["a " * 60, "", None, "x y z x y z x y z", "a\u00a0b a\u00a0b a"]
    found = repetition.measure(texts, 5)
    for i, text in enumerate(texts):
        own = (text or "").replace("\n", " ").split(" ")
        own = [w for w in own if w]
        assert (found["n_covered_words"][i], found["longest_repeat"][i]) == repeats(own, 5)
        assert found["n_repeat_words"][i] == repeats(own, 3)[0]


def test_repetition_rules_keep_clean_and_drop_repeating_texts(documents):
    clean = " ".join(f"word{i}" for i in range(100))
    looped = " ".join(f"word{i % 12}" for i in range(100))
    passage = clean + "\n" + clean
    docs = documents([(1, clean, "en", "a"), (2, looped, "en", "a"), (3, passage, "en", "a"), (4, None, None, None)])
    kept = {r.doc_id: (r.base_failed, r.kept) for r in repetition.judge_repetition(docs).collect()}
    assert kept == {1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False)}
    left = repetition.passing_documents(docs)
    assert left.columns == docs.columns and [r.doc_id for r in left.collect()] == [1]


def test_lines_symbols_and_characters(documents):
    docs = documents([(1, "a #b\n\na #b\n \nc|\n", "en", "a")])
    r = repetition.judge_repetition(docs).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == (5, 8, 3, 1)


def test_token_counts_equal_the_library(odd_documents, tokenizers):
    import sentencepiece

    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    more = ["  a  b ", "\n\n x\n", "▁a ▁", "a▁b", "x<s>y</s> <unk> <0x0A>", "\r\n a\r\n};\r\n", "\t\tfoo", "a" * 999]
    assert [token_counts.counts_of(file).count(t) for t in more] == [len(model.encode(t)) for t in more]
    counted = token_counts.count_tokens(odd_documents, file, limit=50).collect()
    texts = [r.text or "" for r in odd_documents.collect()]
    assert [r.n_tokens for r in counted] == [len(model.encode(t)) for t in texts]
    assert [r.n_bytes for r in counted] == [len(t.encode()) for t in texts]
    assert [r.over_limit for r in counted] == [len(model.encode(t)) > 50 for t in texts]


def test_packing_is_an_exact_round_trip(odd_documents, tokenizers):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)

    def ids(text):
        return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")

    for text in ["It's I'LL ''s", "<|endoftext|> a", "É e\u0301 \u0301", "a\x1cb\x85c", "ß İ ı ＡＢＣ", "3.14, x--y"]:
        assert packing.token_ids(file).of(text) == ids(text)[:-1].tobytes()
    pieces = packing.pack(odd_documents, file).collect()
    want = {}
    for r in odd_documents.collect():
        own = ids(r.text)
        for start in {p.start for p in pieces if p.doc_id == r.doc_id and p.doc_tokens == len(own)}:
            [length] = {p.length for p in pieces if (p.doc_id, p.start, p.doc_tokens) == (r.doc_id, start, len(own))}
            key = (r.doc_id, start, length, zlib.crc32(own[start:start + length].tobytes()))
            want[key] = want.get(key, 0) + 1
    got = {}
    for p in pieces:
        key = (p.doc_id, p.start, p.length, p.ids_crc32)
        got[key] = got.get(key, 0) + 1
    assert got == want
    assert sum(p.length for p in pieces) == sum(len(ids(r.text)) for r in odd_documents.collect())
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 4096


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(0).integers(1, 4096, 400)
    spread = packing.windows(sizes, 4096)
    sums = [sizes[m].sum() for m in spread]
    assert sorted(i for m in spread for i in m) == list(range(400)) and max(sums) <= 4096
    assert sum(sums) > 0.9 * 4096 * len(sums)


def test_languages_are_found_on_held_out_texts(spark, documents):
    rng = random.Random(3)
    syllables = {"en": "the ing tion wh sh ly".split(), "fr": "eau eux è ç oi que".split(), "de": "sch ß ü ung pf ei".split()}

    def text(lang):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4))) for _ in range(30))

    rows = [(i, text(lang), lang, "a") for i in range(300) for lang in [list(syllables)[i % 3]]]
    rows += [(900, None, "en", "a"), (901, "12 ## 3", "en", "a"), (None, text("fr"), None, None)]
    found = {r.doc_id: r for r in language.identify_languages(documents(rows)).collect()}
    for i, _, lang, _ in rows[:300]:
        assert found[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert found[i].lang_pred == lang and 0 <= found[i].score <= 1
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[None].lang_pred == "fr"
    nothing = language.identify_languages(documents(rows).withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_rare_languages_are_learnt_from_small_samples(documents):
    rows = [(i, f"hello there number {i} one", "en", "a") for i in range(2000)]
    rows += [(i, f"žluťoučký kůň úpěl {i}", "cs", "a") for i in range(2000, 2010)]
    languages, weights = language.train(documents(rows), sample_documents=40)
    assert languages == ["cs", "en"] and np.allclose(np.exp(weights[0]), [10 / 2010, 2000 / 2010])
    best, score = language.posteriors(["kůň", "hello", "7", None], weights)
    assert best.tolist() == [0, 1, -1, -1] and score[2] == 0


def test_very_long_texts_are_scored_in_pieces(documents, monkeypatch):
    rows = [(1, "hello there " * 20, "en", "a"), (2, "kůň úpěl " * 20, "cs", "a")]
    languages, weights = language.train(documents(rows))
    text = ". " * 50 + "kůň hello there " * 9
    whole = language.posteriors([text, "kůň"], weights)
    monkeypatch.setattr(language, "SLICE_BYTES", 40)
    cut = language.posteriors([text, "kůň"], weights)
    assert whole[0].tolist() == cut[0].tolist() == [1, 0] and np.allclose(whole[1], cut[1], atol=0.01)


def test_repeats_of_a_very_repetitive_text():
    found = repetition.measure(["a b c " * 100_000], 10)
    assert (found["n_covered_words"][0], found["longest_repeat"][0]) == (300_000, 299_997)
