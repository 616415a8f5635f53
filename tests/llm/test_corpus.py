"""Corpus operators on small made-up documents, each against a plain version of the same rule."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starlane.llm import (decontamination, exact_dedup, exchange, language_id, lm_scoring, ngram_join, packing,
                          paragraph_dedup, passages, repeated_strings, sharding, token_files)
from starlane.llm.encoding import Encoder

SCHEMA = "doc_id bigint, text string, lang string, key string"


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared passages, odd and empty texts."""
    rng = random.Random(3)
    out: dict[int, str | None] = {i: _sentence(rng, rng.randint(1, 150)) for i in range(60)}
    base, passage = _sentence(rng, 120).split(), _sentence(rng, 70)
    for i in range(60, 90):  # a third of all rows are copies or near copies of one text
        words = list(base)
        if i % 3:
            words[rng.randrange(120)] = f"x{i}"
        out[i] = " ".join(words) if i % 2 else " ".join(words).upper().replace("É", "é")
    for i in range(90, 100):
        out[i] = f"{_sentence(rng, 9)}\n{passage}\n{_sentence(rng, 40)}"
    out |= {100: None, 101: "", 102: " \n\t", 103: "a  b\x1c!c <|endoftext|>", 104: "word " * 30000, 105: "́x ñ中文 'street"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with a column whose name the operators use themselves."""
    return spark.createDataFrame([(k, t, None, "mine") for k, t in texts.items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _low(text: str | None) -> bytes:
    return (text or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))


def _words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", _low(text))


def _components(sets: dict, percent: int) -> dict:
    parent = {k: k for k in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    names = sorted(k for k in sets if sets[k])
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {k: root(k) for k in sets}


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab É.\n\t'1́\x1c\x85\xa0中|s"))), max_size=5))
def test_encoder_agrees_with_whole_texts(texts):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(_path(name))
        plain.encode_special_tokens = True
        got = [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(_path(name), 1).encode(texts)]
        assert got == [plain.encode(t, add_special_tokens=False).ids + [1] for t in texts]


@settings(max_examples=50, deadline=None)
@given(st.sets(st.integers(0, 2 ** 64 - 1), max_size=60))
def test_key_code_round_trip(keys):
    array = np.array(sorted(keys), dtype=np.uint64)
    assert (exchange.decode_keys(exchange.encode_keys(array), len(array)) == array).all()


def test_coding_many_keys_takes_little_more_memory_than_their_bits():
    keys = np.unique(np.random.default_rng(1).integers(0, 2 ** 61, 100_000, dtype=np.uint64))
    tracemalloc.start()
    try:
        exchange.encode_keys(keys)
        assert tracemalloc.get_traced_memory()[1] < 100 * len(keys)
    finally:
        tracemalloc.stop()


@given(st.lists(st.one_of(st.integers(1, 300), st.integers(1, 2 ** 62))))
def test_count_code_round_trip(counts):
    code = exchange.encode_counts(np.array(counts, dtype=np.int64))
    assert exchange.decode_counts(code, len(counts)).tolist() == counts


def test_shards_are_even_repeatable_and_complete(spark, docs, empty):
    rows = docs.select("doc_id", "key")
    repeated = rows.unionByName(rows.where("doc_id < 7"))
    found = [tuple(r) for r in sharding.shard_rows(repeated, 5, seed=9).collect()]
    assert sorted(r[0] for r in found) == sorted(r[0] for r in repeated.collect())
    slots = defaultdict(list)
    for _, _, shard, slot in found:
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shard_rows(repeated.repartition(3), 5, seed=9)
    assert sorted(tuple(r) for r in again.collect()) == sorted(found)
    assert sharding.shard_rows(empty, 5).count() == 0


def test_token_files_round_trip(spark, docs, empty, texts, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), _path("word_bpe_49k.json"), 1)
    plain, start = Tokenizer.from_file(_path("word_bpe_49k.json")), 0
    plain.encode_special_tokens = True
    for row in token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("key").collect():
        ids = plain.encode(texts[row["key"]] or "", add_special_tokens=False).ids + [1]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "e"), _path("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_packing_places_every_token_once(docs, empty, texts):
    rows = packing.pack_documents(docs, _path("byte_bpe_50k.json"), 1).collect()
    by_doc, by_window, by_step = defaultdict(list), defaultdict(list), defaultdict(dict)
    for r in rows:
        by_doc[r["key"]].append(r)
        by_window[r["sequence_id"]].append(r)
        by_step[r["step"]][r["sequence_id"]] = r["window"]
    encoder = Encoder(_path("byte_bpe_50k.json"), 1)
    assert set(by_doc) == set(texts)
    for key, own in by_doc.items():
        assert b"".join(r["ids"] for r in sorted(own, key=lambda r: r["start"])) == encoder.encode([texts[key] or ""])[0]
    for own in by_window.values():
        own.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in own]).tolist()
        assert [r["offset"] for r in own] == [0, *ends[:-1]] and ends[-1] <= own[0]["window"]
    assert all(sum(own.values()) <= packing.STEP_WINDOWS * 2048 for own in by_step.values())
    assert packing.pack_documents(empty, _path("byte_bpe_50k.json"), 1).count() == 0


def test_exact_copies(docs, empty, texts):
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[_low(text)].append(key)
    found = {r["key"]: (r["keep"], r["group_size"], r["text_sha256"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {k: (max(groups[_low(t)]), len(groups[_low(t)]), hashlib.sha256(_low(t)).hexdigest())
                     for k, t in texts.items()}
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r[0] for r in kept.collect()) == sorted(map(max, groups.values()))
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_near_copies(docs, empty, texts):
    sets = {}
    for key, text in texts.items():
        w = _words(text)
        sets[key] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    found = {r["key"]: (r["n_shingles"], r["component"]) for r in ngram_join.similar_documents(docs).collect()}
    roots = _components(sets, 80)
    assert found == {k: (len(sets[k]), roots[k]) for k in sets}
    assert ngram_join.similar_documents(empty).count() == 0


def test_repeated_paragraphs(docs, empty, texts):
    sets = {}
    for key, text in texts.items():
        for i, line in enumerate((text or "").split("\n")):
            w = _words(line)
            if len(w) >= 25:
                sets[key, i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)}
    found = {((r[0], r[1]), (r[3], r[4])) for r in paragraph_dedup.repeated_paragraphs(docs).collect()}
    assert found == {(k, root) for k, root in _components(sets, 80).items() if root != k}
    left = {r["doc_id"]: r["text"] for r in paragraph_dedup.remove_repeated_paragraphs(docs).collect()}
    assert left[90] == texts[90] and left[91].split("\n") == texts[91].split("\n")[::2] and left[100] is None
    assert paragraph_dedup.repeated_paragraphs(empty).count() == 0


def test_passages_inside_lines_and_over_line_breaks(spark, docs, empty, texts):
    rng = random.Random(5)
    shared = _sentence(rng, 51).split()  # made-up words, as are those around them
    own = [_sentence(rng, n) for n in (30, 60, 80, 20)]
    rows = [(1, f"{own[0]} {' '.join(shared)} {own[1]}"), (2, f"{own[2]} {' '.join(shared)}"),
            (3, f"{own[3]} {' '.join(shared[:20])}\n{' '.join(shared[20:])} {own[0][:50]}"), (4, None)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == [(2, 80, 51, 1, 30), (3, 20, 51, 1, 30)]
    seen, covered = {}, defaultdict(set)
    for key in sorted(texts):
        w = _words(texts[key])
        for i in range(len(w) - 24):
            if seen.setdefault(tuple(w[i:i + 25]), (key, i)) != (key, i):
                covered[key] |= set(range(i, i + 25))
    got = defaultdict(set)
    for r in passages.repeated_passages(docs).collect():
        got[r["key"]] |= set(range(r["first_word"], r["first_word"] + r["n_words"]))
    assert got == covered
    assert passages.repeated_passages(empty).count() == 0


def test_changed_passages_in_short_lines(spark):
    rng = random.Random(7)
    words = _sentence(rng, 90).split()  # made-up words, wrapped at 12 and at 9 words a line
    other = words[:40] + ["changed"] + words[41:65] + ["one", "more"] + words[65:]

    def wrapped(own: list[str], n: int) -> str:
        return "\n".join(" ".join(own[i:i + n]) for i in range(0, len(own), n))

    rows = [(1, wrapped(_sentence(rng, 24).split() + words, 12)), (2, wrapped(other + _sentence(rng, 30).split(), 9))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), changed=5)
    assert list(map(tuple, found.collect())) == [(2, 0, 92, 1, 24)]


def test_repeated_strings(docs, empty, texts):
    size, seen = 40, Counter()
    data = {k: (t or "").encode() for k, t in texts.items()}
    for text in data.values():
        seen.update(text[i:i + size] for i in range(len(text) - size + 1))
    for r in repeated_strings.remove_repeated_strings(docs, length=size).collect():
        text = data[r["key"]]
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i:i + size] = True
        assert (r["n_bytes"], r["n_removed"]) == (len(text), gone.sum())
        assert r["kept"] == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert r["n_spans"] == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
    assert repeated_strings.remove_repeated_strings(empty).count() == 0


def test_scores_follow_the_counts_of_other_documents(docs, empty, texts):
    grams = {k: [Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) for n in (1, 2, 3)]
             for k, w in ((k, _words(t)) for k, t in texts.items())}
    everything = [sum((g[n] for g in grams.values()), Counter()) for n in range(3)]
    total = sum(everything[0].values())
    for r in lm_scoring.score_documents(docs).collect():
        w, want = _words(texts[r["key"]]), 0.0

        def others(gram, own=grams[r["key"]], n=len(w)):
            return everything[len(gram) - 1][gram] - own[len(gram) - 1][gram] if gram else max(total - n, 1)

        for j in range(len(w)):
            longest = min(3, j + 1)
            for n in range(longest, 0, -1):
                gram = tuple(w[j - n + 1:j + 1])
                if others(gram) > 0:
                    want += math.log10(others(gram) / others(gram[:-1])) + (longest - n) * math.log10(0.4)
                    break
            else:
                want += math.log10(0.5 / others(())) + (longest - 1) * math.log10(0.4)
        assert r["n_words"] == len(w) and r["log_score"] == pytest.approx(want, rel=1e-6, abs=1e-6)
    assert lm_scoring.score_documents(empty).count() == 0


def test_scores_tell_words_with_nearly_equal_hashes_apart(spark):
    # Made-up words whose hashes agree in their first 44 bits.
    rows = [(1, "yjdvenea"), (2, "vjhireai")]
    found = lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r["log_score"] for r in found] == pytest.approx([math.log10(0.5)] * 2)


def test_contamination(spark, docs, empty, texts):
    tests = [(1, " ".join(texts[3].split()[:14]).upper().replace("É", "é") or None), (2, None), (None, texts[95].split("\n")[1]),
             (4, "word word")]
    benchmark = spark.createDataFrame(tests, "item_id bigint, text string")
    letters = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in tests:
        w = letters.findall(_low(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])] |= {str(item)} - {"None"}
    for r in decontamination.find_contamination(docs, benchmark).collect():
        w, hit, items = letters.findall(_low(texts[r["doc_id"]])), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    items |= windows[tuple(w[i:i + n])]
        assert (r["n_words"], sum(s["words"] for s in r["spans"]), r["items"]) == (len(w), len(hit), sorted(items))
    clean = {r["doc_id"]: r["text"] for r in decontamination.remove_spans(docs, benchmark).collect()}
    assert clean[95] == texts[95].replace(texts[95].split("\n")[1], "") and clean[5] == texts[5]
    assert decontamination.remove_contaminated(docs, benchmark).where("doc_id in (90, 95, 104)").count() == 0
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.find_contamination(empty, benchmark).count() == 0


def test_languages_of_held_out_documents(spark, docs, empty, mid_dir):
    rows = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.train_on(rows.where("doc_id % 4 > 0"))
    found = language_id.identify_languages(rows.where("doc_id % 4 = 0"), model)
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    odd = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(odd[k]["lang_pred"] == "und" and odd[k]["score"] == 0 for k in (100, 101, 102))
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    unlabelled = language_id.identify_languages(docs, language_id.train_on(docs))
    assert unlabelled.where("lang_pred <> 'und'").count() == 0
    assert language_id.identify_languages(empty, model).count() == 0
