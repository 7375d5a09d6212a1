"""Each corpus operator against a brute-force version, on small made-up rows with nulls, repeats and odd texts."""

import base64
import collections
import datetime as dt
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from equiscan.llm import archives, embeddings, exact_dedup, licences, line_dedup, packing, quality, simhash, token_files, word_table
from equiscan.llm.components import components
from equiscan.llm.edit_distance import within_edits

WORDS = "the a of and line text corpus model token data École straße naïve x1 42 don't end. stop, what!!".split()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    rnd = random.Random(11)
    base = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 60))) for _ in range(40)]
    texts = base + base[:8] + [t.replace(" ", "\t \n", 3) for t in base[:5]] + [t + " tail" for t in base[5:20]]
    texts += [None, "", " \n\t", "<|endoftext|> J̌ İ", "中文 \U0001f600", " ".join(rnd.choices(WORDS, k=9000))]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[4]), (None, None)]
    rnd.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    # An extra column whose name the operators use themselves.
    return spark.createDataFrame([(i, t, "z") for i, t in _texts()], "doc_id bigint, text string, ids string").repartition(3).checkpoint()


def _set(rows):
    return sorted(map(tuple, rows), key=str)


def _groups(n, pairs):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        root[find(a)] = find(b)
    return [find(i) for i in range(n)]


def _least(keys):
    return min((k for k in keys if k is not None), default=None)


def test_exact_duplicates(docs):
    groups = collections.defaultdict(list)
    for i, t in _texts():
        groups[re.sub(r"[\x20\t-\r]+", " ", t or "")].append(i)
    want = [(i, _least(ids), len(ids), i == _least(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids]
    assert _set(exact_dedup.exact_duplicates(docs).collect()) == _set(want)


def test_golomb_codes_round_trip():
    rnd = np.random.default_rng(1)
    for values in ([], [0], [5], range(100), np.unique(rnd.integers(0, 1 << 50, 1000))):
        values = np.array(values, np.int64)
        assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)) == values).all()


def test_covering_masks_leave_out_any_two_bits():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_fingerprint_groups(docs):
    from xxhash import xxh64_intdigest

    rows = _texts()
    prints = []
    for _, t in rows:
        words = re.findall(r"[^\x20\t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        h = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    group = _groups(len(rows), [(a, b) for a in range(len(rows)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2])
    least = {g: _least(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    want = [(i, p - (1 << 64) if p >> 63 else p, least[g]) for (i, _), p, g in zip(rows, prints, group, strict=True)]
    assert _set(simhash.near_duplicates(docs).collect()) == _set(want)


def test_links_join_fingerprints_exactly_within_two_bits(spark):
    rnd = random.Random(2)
    prints = {rnd.getrandbits(63) for _ in range(30)}
    for p in list(prints):
        for flips in (1, 2, 2, 3, 4):
            prints.add(p ^ sum(1 << b for b in rnd.sample(range(63), flips)))
    prints = sorted(prints)
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"))
    at = {p: i for i, p in enumerate(prints)}
    got = _groups(len(prints), [(at[r.a], at[r.b]) for r in found.collect()])
    want = _groups(len(prints), [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2])
    assert {tuple(i for i, g in enumerate(got) if g == h) for h in got} == {tuple(i for i, g in enumerate(want) if g == h) for h in want}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(70, 60), (5, 5), (None, 3)], "a bigint, b bigint")
    assert {r.node: r.component for r in components(links).collect()} == dict.fromkeys(range(51), 0) | {60: 60, 70: 60}


@pytest.fixture(scope="module")
def ids(tokenizer):
    table = Tokenizer.from_file(tokenizer)
    table.no_truncation()
    table.no_padding()
    return table, [(i, np.array(table.encode(t or "", add_special_tokens=False).ids, "<u4")) for i, t in _texts()]


def test_word_table_equals_the_tokenizer(docs, tokenizer, ids):
    table, coded = ids
    want = [(i, x.tobytes(), table.decode(x.tolist(), skip_special_tokens=False)) for i, x in coded]
    assert _set((r.doc_id, bytes(r.ids), r.text) for r in word_table.encode_corpus(docs, tokenizer, decoded=True).collect()) == _set(want)


def test_token_files_round_trip_in_order(spark, docs, tokenizer, ids, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert _set((r.doc_id, bytes(r.ids)) for r in rows) == _set((i, np.append(x, 1).astype("<u4").tobytes()) for i, x in ids[1])
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    order = [(r.doc_id is not None, r.doc_id or 0) for r in rows]
    assert order == sorted(order)


def test_block_decodes_from_any_checkpoint_and_notices_damage():
    x = np.random.default_rng(3).zipf(1.3, 600_000).clip(0, 60_000).astype(np.uint32)
    kinds, counts = np.unique(x, return_counts=True)
    table = token_files.Frequencies(kinds.tolist(), counts.tolist())
    block = {"part": 0, "block": 0, "sizes": [len(x)]} | token_files.encode_block(x, table)
    assert (token_files.decode_block(block, table) == x).all() and len(block["marks"]) > 1
    start = token_files.MARK_STEPS * block["lanes"]
    assert (token_files.decode_from(block, table, 1, 3) == x[start : start + 3 * block["lanes"]]).all()
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_block(block | {"crc32": 0}, table)


def test_packing_places_every_token_once(docs, tokenizer, ids):
    rows = packing.pack(docs, tokenizer, size=64).collect()
    texts = collections.defaultdict(list)
    for i, x in ids[1]:
        texts[i].append(np.append(x, 1).astype("<u4").tobytes())
    assert all(any(bytes(r.ids) == t[4 * r.start : 4 * (r.start + r.length)] for t in texts[r.doc_id]) for r in rows)
    assert sum(r.length for r in rows) == sum(len(t) // 4 for own in texts.values() for t in own)
    windows = collections.defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
    for pieces in windows.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(n for _, n in pieces) <= 64


def test_embeddings(spark):
    rnd = np.random.default_rng(4)
    base = rnd.normal(size=(60, 64))
    x = np.vstack([base, base[:20] * 3, base[:30] + rnd.normal(size=(30, 64)) * rnd.uniform(0.1, 0.6, (30, 1))]).tolist()
    x += [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] * 64, x[0], x[0]]
    rows = list(enumerate(x))
    good = [i for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v) and any(v)]
    unit = np.array([x[i] for i in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = np.triu(unit @ unit.T >= 0.9, 1)
    group = _groups(len(rows), [(good[a], good[b]) for a, b in np.argwhere(near)])
    links = dict(zip(good, (near | near.T).sum(1).tolist(), strict=True))
    want = [(i, links.get(i, 0), min(j for j, _ in rows if group[j] == group[i])) for i, _ in rows]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert _set((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == _set(want)


def test_licences(spark):
    text = "MIT License. Under the Apache-License; apache license! GNU General Public License, CC BY-NC 4.0 mit licenses"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "Subject to the terms of the Mozilla Public License 2.0"), (4, "...")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in licences.scan_licences(rows).collect()}
    one = found[1]
    assert (one.n_words, one.n_base, one.first_word, one.last_word, one.base_labels) == (19, 5, 0, 12, "apache,cc-by,gpl,mit")
    assert (found[3].labels, found[3].n_base, found[3].first_word) == ("mpl", 0, None)
    assert [(found[k].n_words, found[k].labels, found[k].score) for k in (2, 4)] == [(0, "", 0.0)] * 2


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://b.com/x", "same"), (2, "https://www.a.com/?q=1", "same"), (3, "http://a.com/", None), (4, None, "é\r\n\r\nWARC/1.1"), (None, "x", "same")]
    df = spark.createDataFrame([(*p, dt.datetime(2024, 1, 1)) for p in pages], "page_id bigint, url string, html string, captured_at timestamp").repartition(2)
    archives.write_archives(df, str(tmp_path / "w"))
    rows = archives.read_captures(spark, str(tmp_path / "w")).collect()
    assert [(r.url_key, r.page_id) for r in rows] == sorted(((r.url_key, r.page_id) for r in rows), key=lambda k: (k[0], k[1] or 0))
    want = [(i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(), 2 if i == 1 else None) for i, _, h in pages]
    assert _set((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in rows) == _set(want)


def test_runs_merge_in_order():
    rnd = random.Random(5)
    for count in (0, 1, 2, 3, 7, 8):
        runs = [sorted(rnd.choices(range(50), k=rnd.randint(0, 20))) for _ in range(count)]
        assert list(archives.merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _edited(rnd, line, edits):
    line = list(line)
    for _ in range(edits):
        at = rnd.randrange(len(line) + 1)
        line[at : at + rnd.randint(0, 1)] = rnd.choice(["", "q", "z"])
    return "".join(line)


def test_edit_distance_band():
    rnd = random.Random(6)
    pairs = [(a := "".join(rnd.choices("ab", k=rnd.randint(0, 40))), _edited(rnd, a, rnd.randint(0, 5))) for _ in range(500)]
    pairs = [(a.encode(), b.encode()) for a, b in pairs]
    for most in range(4):
        assert within_edits(*map(list, zip(*pairs, strict=True)), most).tolist() == [_distance(a, b) <= most for a, b in pairs]


def test_edit_distance_compares_every_pair_of_mixed_lengths():
    sizes = [(40, 40), (145, 143), (144, 144), (143, 145), (400, 399)]
    assert within_edits([b"a" * a for a, _ in sizes], [b"a" * b for _, b in sizes], 2).all()


def test_line_dedup(spark):
    rnd = random.Random(7)
    lines = ["".join(rnd.choices("abcdefgh ", k=rnd.randint(25, 60))) for _ in range(25)]
    texts = ["\n".join(_edited(rnd, rnd.choice(lines), rnd.choice([0, 0, 1, 2, 4])) for _ in range(5)) + "\nshort" for _ in range(30)] + [None, "", lines[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4).checkpoint()
    seen, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            if len(line) < 20 or not any(_distance(line, other) <= 2 for other in seen):
                kept.append(line)
            if len(line) >= 20:
                seen.append(line)
        want[i] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, 2, 20).collect()} == want


def test_line_dedup_with_edits_by_length(spark):
    # Made-up lines of letters; near copies stand in other documents and in the same one.
    rnd = random.Random(12)
    lines = ["".join(rnd.choices("abcdefgh ", k=k)) for k in (12, 20, 39, 41, 60, 75, 100, 140, 181, 230)]
    texts = ["\n".join(_edited(rnd, line := rnd.choice(lines), rnd.choice([0, 1, len(line) // 20, len(line) // 10])) for _ in range(6)) for _ in range(15)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3).checkpoint()
    seen, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            near = (int(line_dedup.edits_allowed(np.array([min(len(line), len(x))]), line_dedup.EDITS)[0]) for x in seen)
            if not any(line == x or abs(len(line) - len(x)) <= most and _distance(line, x) <= most for x, most in zip(seen, near, strict=True)):
                kept.append(line)
            seen.append(line)
        want[i] = "\n".join(kept)
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == want


def test_lines_within_the_allowed_edits_share_a_key():
    rnd = random.Random(9)
    for edits in (line_dedup.EDITS, line_dedup.same_edits(2, 20), line_dedup.same_edits(30, 20)):
        for length in [n + d for n, _ in edits[:10] for d in (0, 1, 7, 19)] * 5:
            line = bytes(rnd.choices(range(97, 123), k=length))
            other, most = line, int(line_dedup.edits_allowed(np.array([length]), edits)[0])
            spots = sorted(rnd.sample(range(length), min(most, length)), reverse=True)
            kind = rnd.choice(["grow", "change", "both"])
            for at in spots:  # never shorter than the line, whose length sets the edits
                grow = kind == "grow" or kind == "both" and rnd.random() < 0.5
                other = other[:at] + b"#" + other[at + (not grow) :]
            keys, numbers = line_dedup.line_keys([line, other], edits)
            assert set(keys[numbers == 0]) & set(keys[numbers == 1]), (length, most, kind)


def test_long_lines_with_replaced_words_are_dropped(spark):
    # Made-up sentences.
    rnd = random.Random(10)
    words = ["".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(3, 8))) for _ in range(500)]
    first = rnd.choices(words, k=50)
    one, two, many = first.copy(), first.copy(), first.copy()
    one[20], two[3], two[40] = "other", "second", "words"
    many[::4] = ["replaced"] * len(many[::4])
    lines = [" ".join(x) for x in (first, one, two, many)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string").repartition(2).checkpoint()
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {0: lines[0], 1: "", 2: "", 3: lines[3]}


def test_short_lines_that_recur_are_dropped(spark):
    texts = ["Menu\n\nShare this page\nfirst", "Menu\n\n \t\nShare this page\nsecond", "third\n \t\nShare this page\nMenu\nMenus"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2).checkpoint()
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("\n \t\nsecond", 2), 2: ("third\n \t\nMenus", 2)}


def test_quality_on_held_out_texts(spark):
    # Made-up prose and made-up junk; only some good texts are labelled.
    rnd = random.Random(8)
    good = [(i, " ".join(rnd.choices(WORDS[:10], k=80)) + ".", 1) for i in range(400)]
    junk = [(i, " ".join(w.upper() + "!!" for w in rnd.choices(WORDS[:10], k=80)), 0) for i in range(400, 480)]
    docs = spark.createDataFrame([r[:2] for r in good + junk] + [(900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in good + junk if i % 3 == 0], "doc_id bigint, quality int")
    model = quality.fit(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", model.score(docs.text).alias("s")).collect()}
    right = [(scores[i] >= 0.5) == bool(q) for i, _, q in good + junk if i % 3]
    assert sum(right) / len(right) > 0.98 and 0 <= scores[900] <= 1


def test_quality_when_every_text_is_labelled(spark):
    # Made-up prose and made-up junk.
    rnd = random.Random(12)
    good = [(i, " ".join(rnd.choices(WORDS[:10], k=80)) + ".", 1) for i in range(200)]
    junk = [(i, " ".join(w.upper() + "!!" for w in rnd.choices(WORDS[:10], k=80)), 0) for i in range(200, 300)]
    rows = spark.createDataFrame(good + junk, "doc_id bigint, text string, quality int")
    model = quality.fit(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    kept = {r.doc_id for r in rows.where(model.score(rows.text) >= 0.5).collect()}
    assert kept == {i for i, *_ in good}
