"""The corpus operators against plain versions, on small rows made up here."""

import hashlib
import io
import itertools
import random
import struct
import zipfile
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fxflow.llm import archives, conversations, licences, near_duplicates, neighbours, packing, repeats, sharding
from fxflow.llm.decontamination import _partitions, contained_items
from fxflow.llm.suffixes import repeated_starts, suffix_array
from fxflow.llm.tokens import default_vocabulary, encoder
from fxflow.llm.toxicity import is_held_out, learn_toxicity, toxicity_score

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string, score string"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeéo", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: prose, copies, near copies, shared passages, empty, null, one-byte runs and a long one."""
    rng = random.Random(3)
    base, passage = _prose(rng, 120), _prose(rng, 60)
    near = base.split()
    near[50] = "changed"
    found = [_prose(rng, rng.randint(1, 150)) for _ in range(25)]
    found += [f"{_prose(rng, 40)} {passage} {_prose(rng, 40)}" for _ in range(3)]
    return [*found, base, base, base, " ".join(near), "", None, "z" * 900, "ab " * 200, _prose(rng, 9000), "x"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Two columns have names that results use as well.
    return spark.createDataFrame([(i, t, None, "s", None, "x", None) for i, t in enumerate(texts)], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_encoder_equals_tokenizer():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(default_vocabulary())
    whole.encode_special_tokens = True
    rng, own = random.Random(1), encoder(default_vocabulary())
    parts = [*"ab 's \n\t\r é漢1,.!_-\x1c\x85\xa0 　\x00", "<|endoftext|>", "  ", "'ll", "word", "$$$"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_shards(spark, docs, texts, empty):
    rows = sharding.balanced_shards(docs.union(docs.limit(1)), shards=4).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.balanced_shards(empty).count() == 0
    # One text in a third of all rows: it is divided, and the shards stay even.
    skewed = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the same text of a copy")
                                      .otherwise(F.concat(F.lit("some other text no "), "id")).alias("text"))
    sizes = [r[1] for r in sharding.balanced_shards(skewed).groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.03 * min(sizes)


@pytest.mark.parametrize("shares", [[0.3], [0.9], [0.5, 0.5, 0.3, 0.2, 0.1], [0.05] * 30])
def test_equal_texts_share_a_shard(spark, shares):
    """Texts that fill the given shares of a shard, among others that occur once or twice."""
    n = 24_000
    ends = [int(sum(shares[:i + 1]) * n / 8) for i in range(len(shares))]
    text = F.concat(F.lit("single "), F.lpad((F.col("id") / 2).cast("long").cast("string"), 8, "0"))
    for i, end in reversed(list(enumerate(ends))):
        text = F.when(F.col("id") < end, f"shared text {i:3}").otherwise(text)
    placed = sharding.balanced_shards(spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert placed.groupBy("text_crc32").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    sizes = [r[1] for r in placed.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_shards_of_repeated_rows(spark):
    """Half of all rows are equal and have no id: too many for one shard, so they are divided evenly."""
    ids = F.when(F.col("id") % 2 == 0, F.col("id"))
    rows = spark.range(8000).select(ids.alias("doc_id"), F.when(ids.isNull(), "again and again").otherwise(F.concat(F.lit("text "), ids)).alias("text"))
    shards = sharding.balanced_shards(rows).groupBy("shard").agg(F.sum("size"), F.count_distinct("slot"), F.max("slot") + 1).collect()
    assert len(shards) == 8 and max(r[1] for r in shards) < 1.05 * min(r[1] for r in shards)
    assert all(r[2] == r[3] for r in shards)


def test_chat_round_trip(spark):
    # Made-up turns, some of which look like the marks between turns.
    odd = "</s>[INST] ok [/INST] <\\s> <\\\\/s> <|endoftext|>"
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", odd), (2, 0, "user", "hi"), (2, 1, "assistant", "no"),
            (3, 1, "assistant", None), (3, 0, None, odd), (3, None, "a\nb\\", "last"), (4, 0, "user", "hi"), (4, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packs = conversations.prefix_tree_packs(turns, default_vocabulary())
    got = {r.conv_id: r for r in conversations.conversation_digests(packs, default_vocabulary()).collect()}
    for conv, own in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0)), lambda r: r[0]):
        own = [(r[2] or "", r[3] or "") for r in own]
        learned = "".join(t for role, t in own if role == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(learned))
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    segments = [s for p in packs.collect() for s in p.segments]
    assert len(segments) < len(rows)  # the turn that three conversations begin with is stored once in a pack
    assert conversations.prefix_tree_packs(turns.limit(0), default_vocabulary()).count() == 0


@pytest.fixture
def one_partition(spark):
    """Shuffles give one partition, so that their results are written to one file."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_chat_packs_are_read_in_small_groups(spark, one_partition):
    # Made-up turns of several thousand tokens each.
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinrst", k=3)) for _ in range(3000)]
    rows = [(n, 0, "user", " ".join(rng.choices(words, k=6000))) for n in range(400)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packs = conversations.prefix_tree_packs(turns, default_vocabulary())
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in packs.inputFiles()]
    sizes = [m.row_group(k).total_byte_size for m in files for k in range(m.num_row_groups)]
    assert sum(sizes) > 10e6 and max(sizes) < 8e6
    digests = conversations.conversation_digests(packs, default_vocabulary()).collect()
    want = {n: hashlib.sha256(f"user\n{text}\n".encode()).hexdigest() for n, _, _, text in rows}
    assert {r.conv_id: r.turns_sha256 for r in digests} == want


def test_archive_round_trip(spark):
    long = "é" * 600
    rows = [(1, "http://a/ b", long), (5, None, long), (3, "u", long), (2, "u", "short"), (4, "u", "short"), (6, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in archives.read_packages(archives.write_packages(pages, max_bytes=2000)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 2: ("response", None), 4: ("response", None),
        6: ("response", None)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert archives.read_packages(archives.write_packages(pages.limit(0))).count() == 0


def test_zip64_directory():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        z.writestr("a", b"12345")
    data = file.getvalue()
    # Rewritten by hand as a large archive would be: sizes and places only in ZIP64 fields.
    at, = struct.unpack_from("<I", data, len(data) - 6)
    entry = bytearray(data[at:-22])
    struct.pack_into("<II", entry, 20, 0xFFFFFFFF, 0xFFFFFFFF)
    struct.pack_into("<H", entry, 30, 28)
    struct.pack_into("<I", entry, 42, 0xFFFFFFFF)
    entry += struct.pack("<HHQQQ", 1, 24, 5, 5, 0)
    end = struct.pack("<4sQHHIIQQQQ", b"PK\6\6", 44, 45, 45, 0, 0, 1, 1, len(entry), at)
    locator = struct.pack("<4sIQI", b"PK\6\7", 0, at + len(entry), 1)
    wide = data[:at] + entry + end + locator + struct.pack("<4sHHHHIIH", b"PK\5\6", 0, 0, 1, 1, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    member = archives.zip_members(io.BytesIO(wide), len(wide))["a"]
    assert (member.size, member.header_offset) == (5, 0)
    start = archives.stored_range(io.BytesIO(wide), member)
    assert wide[start:start + 5] == b"12345"


def _fewest(lengths: list[int], capacity: int) -> int:
    """A lower bound of the sequences needed: long pieces share none, and pieces under k fit in no gap under k."""
    bounds = []
    for k in range(capacity // 2 + 1):
        alone = sum(x > capacity - k for x in lengths)
        long = [x for x in lengths if capacity // 2 < x <= capacity - k]
        rest = sum(x for x in lengths if k <= x <= capacity // 2) - (len(long) * capacity - sum(long))
        bounds.append(alone + len(long) + max(0, -(-rest // capacity)))
    return max(bounds)


def test_packing(docs, texts, empty):
    rows = packing.pack_documents(docs, default_vocabulary(), capacity=256).collect()
    own, ids = encoder(default_vocabulary()), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        whole = own.encode(texts[r.doc_id] or "") + b"\0\0\0\0"
        part = whole[4 * r.start:4 * (r.start + r.length)]
        assert zlib.crc32(part) == r.ids_crc32 and (r.length == 256 or r.piece == 0)
        ids[r.doc_id] = ids.get(r.doc_id, b"") + part
    assert ids == {i: own.encode(t or "") + b"\0\0\0\0" for i, t in enumerate(texts)}
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= _fewest([r.length for r in rows], 256) + 1
    assert packing.pack_documents(empty, default_vocabulary()).count() == 0


def test_licences(spark, empty):
    mit = licences.TEMPLATES["mit"]
    rows = [(1, "Released UNDER the MIT-License, under the mit license."), (2, mit.upper()), (3, " ".join(mit.split()[:8])),
            (4, None), (5, "Apache License, Version 2; CC BY-NC 4.0")]
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (9, 2, 1, 5, "mit")
    assert (got[2].n_base, got[2].base_labels, got[2].labels, got[2].first_word) == (0, "", "mit", None)
    assert got[3].labels == "" and 0 < got[3].score < 0.6
    assert (got[4].n_words, got[4].score) == (0, 0.0)
    assert got[5].base_labels == "apache-2,cc-by-nc"
    assert licences.scan_licences(empty).count() == 0


def test_toxicity_learns_pairs(spark):
    # Made up: a text is toxic only if it holds both marked words.
    rng, rows = random.Random(0), []
    for i in range(1500):
        marks = [w for w in ("insultish", "groupname") if rng.random() < 0.5]
        rows.append((i, f"{_prose(rng, 10)} {' '.join(marks)}", int(len(marks) == 2)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(data.drop("toxic"), data.drop("text"))
    held = data.where(is_held_out("doc_id")).select("toxic", toxicity_score(model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.97
    assert learn_toxicity(data.limit(0), data.limit(0)).score([[]])[0] <= 0.5


def test_licence_files(spark):
    header = """%s is free software: you can redistribute it and/or modify it under the terms of the GNU %sGeneral Public
        License as published by the Free Software Foundation, either version %s of the License, or (at your option) any later version."""
    title = """GNU %sGENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright © 2007 Free Software Foundation, Inc.
        <https://fsf.org/> Everyone is permitted to copy and distribute verbatim copies of this license document, but changing
        it is not allowed."""
    want = {
        header % ("This program", "", 3): "gpl-3", header % ("Frob", "", 2): "gpl-2", header % ("This", "Lesser ", 3): "lgpl-3",
        header % ("It", "Affero ", 3): "agpl-3", header % ("This library", "Lesser ", "2.1"): "lgpl-2.1",
        title % "": "gpl-3", title % "LESSER ": "lgpl-3",
        "This work is licensed under the GNU General Public License, version 3": "gpl-3"}
    rows = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    got = {r.doc_id: r for r in licences.scan_licences(rows).collect()}
    assert [got[i].labels for i in range(len(want))] == list(want.values())
    whole = next(p for p in got[0].passages if p.share == 1)
    assert whole.label == "gpl-3" and [tuple(s) for s in whole.spans] == [(0, 0, len(licences.words(header % ("This program", "", 3))))]


@pytest.mark.parametrize("blank, letters, mark", [("/", "abcdeo", "insult"), ("", "abcdeo", "insult"), ("", "天地人山水火木金", "坏蛋")])
def test_toxicity_reads_whole_texts(spark, blank, letters, mark):
    """Made-up texts without blanks, toxic if they hold a marked word behind their first characters."""
    rng, rows = random.Random(0), []
    for i in range(600):
        words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(12)]
        if i % 2:
            words[rng.randint(6, 11)] = mark
        rows.append((i, blank.join(words), i % 2))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(data.drop("toxic"), data.drop("text"))
    held = data.where(is_held_out("doc_id")).select("toxic", toxicity_score(model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.97


def test_contained_items(spark, docs, texts, empty):
    item = " ".join(texts[0].split()[:20]) if len(texts[0].split()) > 30 else " ".join(texts[28].split()[:20])
    part = item.split()
    part[0] = "other"
    items = spark.createDataFrame([(1, item.upper()), (2, " ".join(part)), (3, "too short"), (4, None), (None, item)],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in contained_items(docs, items).collect()}
    holders = {i for i, t in enumerate(texts) if t and item in t}
    assert holders and got == {(i, k): c for i in holders for k, c in ((1, 1.0), (2, 15 / 16))}
    assert contained_items(empty, items).count() == contained_items(docs, items.limit(0)).count() == 0


def test_short_items_and_items_without_blanks(spark):
    docs = spark.createDataFrame([(1, "It is (Blue Whale) here"), (2, "a whale, blue"), (3, "他说今天的天气非常好我们走吧"), (4, "whale")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue whale"), (2, "今天的天气非常好"), (3, "天气"), (4, "Whale?"), (5, "...")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in contained_items(docs, items).collect()}
    assert got == dict.fromkeys([(1, 1), (3, 2), (3, 3), (1, 4), (2, 4), (4, 4)], 1.0)


def test_shingles_meet_partitions_by_their_own_bounds(spark):
    rows = spark.range(1, 5).select("id", _partitions(F.col("id"), {3: 3, 6: 1}).alias("partitions")).collect()
    assert {r.id: r.partitions for r in rows} == {1: [3, 6], 2: [3], 3: [3], 4: []}


def test_suffix_array():
    rng = np.random.default_rng(0)
    for _ in range(100):
        text = rng.integers(97, 97 + rng.integers(1, 5), rng.integers(1, 200)).astype(np.uint8)
        data = text.tobytes()
        strings = [data[i:i + 24] for i in suffix_array(text, 24)]
        assert strings == sorted(strings) and len(strings) == len(data)
        counts = Counter(data[i:i + 24] for i in range(len(data) - 23))
        found = repeated_starts(text, np.arange(len(data)) <= len(data) - 24, 24)
        assert np.flatnonzero(found).tolist() == [i for i in range(len(data) - 23) if counts[data[i:i + 24]] > 1]


@pytest.mark.parametrize("gathered", [40_000, 1])
def test_repeated_strings(docs, texts, empty, gathered):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    want = {}
    for doc, d in enumerate(data):
        covered = {j for i in range(len(d) - 199) if counts[d[i:i + 200]] > 1 for j in range(i, i + 200)}
        if covered:
            want[doc] = bytes(b for j, b in enumerate(d) if j not in covered)
    got = {r.doc: repeats._kept(data[r.doc], r.spans)[0] for r in repeats.repeated_spans(docs, gathered=gathered).collect()}
    assert got == want
    assert repeats.removal_digests(empty).count() == 0


def test_spans_of_a_long_repeat_are_joined(spark):
    """Made-up texts, of which two share long passages; rows may repeat."""
    rng = random.Random(8)
    long, short = _prose(rng, 2000), _prose(rng, 60)
    # What stands beside the passages differs, so that they end where they are meant to.
    rows = [(1, f"0{long}1{short}2"), (2, f"a{short}b{long}c"), (3, _prose(rng, 300)), (None, f"A{long}B"), (None, f"A{long}B")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    n, m = len(long.encode()), len(short.encode())
    got = sorted((r.doc, sorted(map(tuple, r.spans))) for r in repeats.repeated_spans(docs).collect())
    assert got == [(0, [(0, n + 2)]), (1, [(1, n + 1), (n + 2, n + m + 2)]), (2, [(1, m + 1), (m + 2, n + m + 2)])]
    left = Counter((r.doc_id, r.text) for r in repeats.without_repeats(docs).collect())
    assert left == Counter([(1, "012"), (2, "abc"), rows[2], (None, ""), (None, "")])


def test_passages_are_sorted_in_small_parts(monkeypatch):
    sizes, rng = [], random.Random(6)
    monkeypatch.setattr(repeats, "repeated_starts", lambda text, *rest: sizes.append(len(text)) or repeated_starts(text, *rest))
    passages = [rng.randbytes(300).replace(b"\xff", b"a") for _ in range(5000)]
    rows = [(2 * n + k, 0, 0, n, True, data[k:]) for n, data in enumerate(passages) for k in (0, 1)]
    batch = pd.DataFrame(rows, columns=["doc", "mark", "first", "anchor", "single", "data"])
    found = pd.concat(repeats._compare(200)(iter([batch])))
    assert max(sizes) < 1.1 * (1 << 20)
    assert sorted(zip(found["doc"], found["start"], found["end"])) == [(d, 1 - d % 2, 300 - d % 2) for d in range(10_000)]


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(800, 16)).astype(np.float32)
    x[300:600] = x[300]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (None, rows[0][1])]
    data = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(data, data.where("vec_id % 100 = 0"), shard_rows=200).collect()
    hits = 0
    for q in range(0, 800, 100):
        far = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(800), far)) if i != q][:10]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(abs(r.score - far[r.vec_id]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 80 and len(got) == 80
    assert neighbours.nearest_neighbours(data.limit(0), data.limit(0)).count() == 0


def test_near_duplicates(docs, texts, empty):
    hashes = near_duplicates._WordHashes()
    sets = [set(near_duplicates.shingles(t or "", hashes, 5).tolist()) for t in texts]
    alike = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    want = {i: min(j for j in range(len(sets)) if alike(sets[i], sets[j])) for i in range(len(sets))}
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == want
    assert {r.n_links for r in got if r.class_id == want[28]} == {1}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_every_link_of_a_large_class(spark):
    """Made-up near copies, more than can stand close together: links are counted over all pairs."""
    rng = random.Random(8)
    base, rows = _prose(rng, 150).split(), []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(1, 4)):
            words[at] = f"w{i}"
        rows.append((i, " ".join(words)))
    rows.append((3, rows[3][1]))  # a repeated row
    got = {r.doc_id: r.n_links for r in near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    hashes = near_duplicates._WordHashes()
    sets = {i: near_duplicates.shingles(t, hashes, 5) for i, t in rows}
    alike = Counter()
    for a, b in itertools.combinations(sets, 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        alike.update([a, b] if both >= 0.8 * (len(sets[a]) + len(sets[b]) - both) else [])
    assert got == {i: alike[i] for i in sets}

    members = spark.createDataFrame([(i, 0, s.tobytes()) for i, s in sets.items()], "text long, group long, set binary")
    blocks = near_duplicates.links_in_groups(members, 0.8, block_bytes=9000).groupBy("text").agg(F.sum("n_links"))
    assert dict(map(tuple, blocks.collect())) == {i: alike[i] for i in sets}


def test_classes_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.id: r["class"] for r in near_duplicates.connected_classes(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_pipeline_stages_keep_columns(spark, docs, texts):
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns and left.where("doc_id in (29, 30, 31)").count() == 0
    cut = corpus_pipeline.cut_repeats(spark, docs, "")
    assert cut.columns == docs.columns and cut.count() == len(texts)
    assert cut.where("doc_id = 29").first().text == ""


def test_pipeline_sends_texts_to_python_in_small_batches(spark, monkeypatch, tmp_path):
    """Made-up long texts; one in a batch of 6 MB or more is scored as toxic."""
    @F.pandas_udf("double")
    def score_by_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([0.4 if texts.str.len().sum() < 6_000_000 else 0.6] * len(texts))

    monkeypatch.setattr(corpus_pipeline, "learn_toxicity", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "toxicity_score", lambda _: score_by_batch("text"))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.range(0, 400, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 10_000).alias("text"))
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    left = dict(corpus_pipeline.STAGES)["toxicity"](spark, docs, str(tmp_path))
    assert spark.conf.get(key) == before
    assert left.count() == 400  # also when it is read later, with the session's own batches


def test_pipeline_keeps_one_of_repeated_rows(spark, tmp_path):
    """Made-up rows whose ids are repeated or missing."""
    rng = random.Random(5)
    a, b, c, d, item = (_prose(rng, 80) for _ in range(5))
    leak = f"{_prose(rng, 30)} {item}"
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (4, leak), (4, "clean"), (None, f"{item} {leak[:50]}")]
    docs = spark.createDataFrame([(i, t, None, "s", None, "x", None) for i, t in rows], DOCS)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(set(rows) - {(3, c)})
    clean = corpus_pipeline.drop_benchmark_leaks(spark, left, str(tmp_path))
    want = Counter([(1, a), (None, b), (2, c), (3, d), (4, "clean")])
    assert Counter((r.doc_id, r.text) for r in clean.collect()) == want
    assert Counter((r.doc_id, r.text) for r in corpus_pipeline.cut_repeats(spark, clean, "").collect()) == want
