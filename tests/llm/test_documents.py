"""Each operator on small rows, odd ones included, against a plain version."""

import base64
import hashlib
import random
import re
import string
import zlib
from array import array
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from shopstream.llm import contamination, exact_dedup, near_dedup, passages, secrets, sharding, tokens
from shopstream.llm.components import connected_components
from shopstream.llm.tables import BROADCAST_ROWS, keep, small_side

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti") for b in ("ba", "dé", "fa", "go", "ha", "in", "ju")]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_rows():
    """Nulls, empty and very long texts, repeated rows and texts."""
    long = prose(20_000, 1)
    return [(1, None), (2, ""), (3, "  \n"), (4, long), (5, long), (6, "one"), (6, "one"), (None, "one"), (None, None), (7, "ÉA é!"), (8, "x" * 30_000)]


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_shards_hold_every_row_once_and_are_balanced(documents):
    rows = odd_rows() + [(i, prose(i % 50, i)) for i in range(100, 400)]
    got = sharding.shuffle_into_shards(documents(rows), n_shards=7, bucket_bytes=20_000).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=repr) == sorted(rows, key=repr)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(7))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    by_place = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.doc_id and r.doc_id >= 100]
    assert by_place != sorted(by_place)


def test_shards_depend_on_the_seed_and_the_records_only(spark, documents):
    df = documents([(i, prose(20, i)) for i in range(500)])
    places = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, seed in ((4, 1), (7, 1), (7, 2)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            got = sharding.shuffle_into_shards(df.repartition(partitions), n_shards=5, seed=seed, bucket_bytes=9_000)
            places.append({r.doc_id: (r.shard, r.slot) for r in got.collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert places[0] == places[1] != places[2]


def test_written_shards_read_back(spark, documents, scratch_dir):
    sharding.write_shards(documents([(i, prose(5, i)) for i in range(50)]), f"{scratch_dir}/shards", n_shards=3)
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == 50


@pytest.mark.parametrize("text", ["", "   ", "aaaa aaa aa", "\n\n x", "é̀ñ 12345 !!!??", "we'll don't's", "ab" * 3000, "\U0001f600" * 50, "<|endoftext|>", prose(500, 3)])
def test_merge_replay_equals_the_tokenizer_library(text):
    path = tokens.default_rank_file()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    reference = tiktoken.Encoding("reference", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = tokens.BytePairCoder.from_file(path)
    (ids,) = coder.encode([text])
    assert list(array("I", ids)) == reference.encode_ordinary(text)
    assert coder.decode(ids).decode() == text


def test_tokens_round_trip_and_replace_columns(documents):
    path = tokens.default_rank_file()
    df = documents([(*row, 9) for row in odd_rows()], "doc_id long, text string, n_tokens long")
    for r in tokens.decode_tokens(tokens.encode_texts(df, path), path).collect():
        assert bytes(r.decoded).decode() == (r.text or "")
        assert r.n_tokens == len(r.token_ids) // 4


def test_copies_equal_sql(spark, documents):
    rows = [(i, prose(3, i % 40)) for i in range(200)] + [(900, None), (901, ""), (902, None)]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(documents(rows)).collect()}
    table = documents(rows).toPandas()
    connection = duckdb.connect()
    connection.register("documents", table)
    expected = connection.sql(exact_dedup.DOCUMENT_COPIES_SQL).fetchall()
    assert got == {row[:4] for row in expected}


def test_copies_of_odd_rows(documents):
    got = exact_dedup.find_copies(documents(odd_rows())).collect()
    assert len(got) == len(odd_rows())
    sizes = {(r.doc_id, r.text): r.group_size for r in got}
    assert sizes[1, None] == sizes[2, ""] == 3 and sizes[6, "one"] == 3
    assert [r.doc_id for r in got if r.kept and r.group_size == 2] == [5]
    assert exact_dedup.find_copies(documents([])).count() == 0


def test_cuckoo_index_inserts_deletes_and_grows():
    index = exact_dedup.CuckooIndex(buckets=2)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, digest in enumerate(digests):
        assert index.find(digest) is None
        index.insert([digest, i])
    for digest in digests[::2]:
        index.delete(digest)
    assert [index.find(d) is None for d in digests] == [i % 2 == 0 for i in range(3000)]
    assert sorted(x[1] for x in index.entries()) == list(range(1, 3000, 2))


def test_index_updates(spark):
    digest = [bytes([i]) * 32 for i in range(4)]
    schema = "digest binary, keep_id long, copies long, deleted boolean"
    first = exact_dedup.update_index(spark.createDataFrame([(digest[0], 1, 2, False), (digest[1], 5, 1, False), (digest[1], None, 1, False)], schema))
    changes = spark.createDataFrame([(digest[0], None, None, True), (digest[1], 4, 1, False), (digest[2], 7, 1, False)], schema)
    second = exact_dedup.update_index(changes, first, parts=3)
    assert {(bytes(r.digest), r.keep_id, r.copies) for r in second.collect()} == {(digest[1], 5, 3), (digest[2], 7, 1)}


def edited(text, every, seed):
    words = text.split()
    for i in range(seed % every, len(words), every):
        words[i] = f"w{seed}x{i}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(documents):
    rows, n = [], 0
    for group in range(12):
        base = prose(200, group)
        for copy in range(12):
            rows.append((n := n + 1, edited(base, 40 + 25 * (copy % 5), copy) if copy else base))
    rows += [(n + i, prose(150, 1000 + i)) for i in range(1, 40)]
    shingles = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in rows if (w := t.split())}
    parent = {i: i for i, _ in rows}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for a in shingles:
        for b in shingles:
            if a < b and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    got = by_id(near_dedup.near_duplicates(documents(rows)))
    assert {i: r.class_id for i, r in got.items()} == {i: top(i) for i, _ in rows}


def test_near_duplicates_within_a_crowd_that_shares_a_passage(documents):
    passage = prose(130, 5)
    rows = []
    for i in range(150):
        own = f"{passage} {prose(70, 100 + i)}"
        rows += [(2 * i, own), (2 * i + 1, own.replace(own.split()[-20], f"new{i}", 1))]
    got = by_id(near_dedup.near_duplicates(documents(rows)))
    assert {i: r.class_id for i, r in got.items()} == {i: i - i % 2 for i, _ in rows}


def test_near_duplicates_within_a_family_that_is_nearly_similar(documents):
    template = prose(200, 6)
    rows = []
    for i in range(600):
        own = prose(30, 1000 + i).split()
        near = [f"new{i}" if k % 7 == 3 else word for k, word in enumerate(own)]
        rows += [(2 * i, f"{template} {' '.join(own)}"), (2 * i + 1, f"{template} {' '.join(near)}")]
    got = by_id(near_dedup.near_duplicates(documents(rows)))
    assert {i: r.class_id for i, r in got.items()} == {i: i - i % 2 for i, _ in rows}


def test_commonness_of_shingles_takes_a_byte_a_cell(documents):
    texts = documents([(1, "one two three four five"), (2, "one two three four five"), (3, "six seven eight nine ten")])
    common = near_dedup.commonness(texts)
    assert common.nbytes == 1 << near_dedup.CELL_BITS
    words = near_dedup.words_of(pa.array(["one two three four five", "six seven eight nine ten"]), near_dedup.WORD_BYTES, near_dedup.LOWER)
    shared, sole = (common[near_dedup.cells(near_dedup.shingles(words.hashes[a:b]))] for a, b in zip(words.bounds, words.bounds[1:]))
    assert shared.tolist() == [7] and sole.tolist() == [0] and np.count_nonzero(common) == 1


def test_what_grows_with_the_corpus_is_never_broadcast(spark, documents):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan(near_dedup.near_duplicates(documents([(i, prose(30, i // 2)) for i in range(20)])))
    # Equal values take hardly any room in a file, but all of it in memory.
    large = keep(spark.range(BROADCAST_ROWS + 1).selectExpr("id", "repeat('la ', 50) as value"))
    joined = [plan(spark.range(10).join(small_side(df, df.count()), "id", "left")) for df in (large, large.limit(9))]
    assert ["Broadcast" in x for x in joined] == [False, True]


def test_near_duplicates_of_odd_rows(documents):
    got = near_dedup.near_duplicates(documents(odd_rows() + [(20, "ONE!"), (21, "?!")])).collect()
    assert len(got) == len(odd_rows()) + 2
    classes = {r.doc_id: r.class_id for r in got}
    assert classes[5] == 4 and classes[20] == 6 and classes[21] == 21 and classes[None] is None
    assert near_dedup.near_duplicates(documents([])).count() == 0


def test_reordered_text_is_no_near_duplicate(documents):
    a, b = prose(300, 1), prose(300, 2)
    got = by_id(near_dedup.near_duplicates(documents([(1, f"{a} {b}"), (2, f"{b} {a}")])))
    assert got[1].class_id != got[2].class_id


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (8, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def phrase_words(text):
    lower = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_contamination_equals_brute_force(documents, spark):
    items = [(1, prose(30, 50)), (2, "ÉA é"), (3, None), (4, "!!"), (5, prose(13, 51)), (6, prose(30, 50)), (7, "one")]
    rows = odd_rows() + [(i, f"{prose(20, i)} {prose(30, 50 + i % 3).upper() if i % 2 else prose(30, 50)[30:]}, {prose(i, 9)}") for i in range(100, 160)]
    found = contamination.find_phrases(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.hit_items) for r in found.collect()), key=repr)
    expected = []
    for i, text in rows:
        words, hit, hits = phrase_words(text), set(), set()
        for item, phrase in items:
            terms = phrase_words(phrase)
            size = min(13, len(terms))
            windows = {tuple(terms[k : k + size]) for k in range(len(terms) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    hits.add(str(item))
        expected.append((i, len(words), len(hit), sorted(hits)))
    assert got == sorted(expected, key=repr)


def test_many_hits_leave_other_documents_where_they_are(documents, spark, monkeypatch):
    rows = odd_rows() + [(i, f"{prose(20, i)} {prose(30, 50) if i % 9 == 0 else ''}") for i in range(100, 400)]
    items = spark.createDataFrame([(1, prose(30, 50)), (2, "one")], "item_id long, text string")
    few = contamination.find_phrases(documents(rows), items).collect()
    moved = []
    shuffled = contamination.by_shuffle
    monkeypatch.setattr(contamination, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(contamination, "by_shuffle", lambda found: moved.append(found) or shuffled(found))
    many = contamination.find_phrases(documents(rows), items)
    assert sorted(many.collect(), key=repr) == sorted(few, key=repr)
    other = contamination.looked_up(documents(rows), moved[0], "doc_id").filter("_key is null")
    # Rows without a hit come in the partitions of the table, after those that were shuffled.
    assert other.filter("doc_id < 400 and doc_id % 9 != 0 and doc_id >= 100").select(F.spark_partition_id()).distinct().count() == documents(rows).rdd.getNumPartitions()


def test_edited_phrase_is_near_wherever_it_stands(documents, spark):
    item = "first ka lo mi nu last"
    rows = [(i, f"{'so ' * i}first ka lo or mi nu last {'ka lo mi nu ' * 5}") for i in range(16)]
    found = contamination.find_phrases(documents(rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r.near_items) for r in found.collect()} == {i: (0, 1) for i in range(16)}


def test_items_with_a_shared_or_missing_id(documents, spark):
    items = [(1, "ka lo mi"), (1, "so ti re"), (None, "nu fa go"), (2, "ka lo mi"), (3, "ha ha")]
    rows = [(1, "x ka lo mi x"), (2, "so ti re ka lo mi"), (3, "nu fa go x")]
    found = contamination.find_phrases(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r.hit_items) for r in found.collect()} == {1: (3, ["1", "2"]), 2: (6, ["1", "2"]), 3: (3, [])}


def test_contamination_without_items(documents, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in contamination.find_phrases(documents(odd_rows()), none).collect()} == {0}


def test_passages_equal_brute_force(documents):
    shared = [prose(n, 70 + n) for n in (49, 50, 51, 90, 200)]
    rows = [(i, f"{prose(i % 30, i)}\n{shared[i % 5]} {prose(40, i)}\t{shared[i * 7 % 5]}") for i in range(1, 80)]
    rows += [(100, None), (101, ""), (102, shared[0]), (103, shared[1]), (104, prose(50, 9) * 3), (-5, shared[1])]
    first = {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    for i, r in by_id(passages.cut_passages(documents(rows))).items():
        gone = {j for k in range(len(words[i]) - 49) if first[tuple(words[i][k : k + 50])] < i for j in range(k, k + 50)}
        assert (r.n_words, r.n_removed) == (len(words[i]), len(gone))
        assert r.kept_text == " ".join(w for j, w in enumerate(words[i]) if j not in gone)


def test_notice_in_every_document_is_sent_once_a_part():
    import numpy as np

    hashes, docs = np.repeat(np.arange(5, dtype=np.uint64), 1000), np.tile(np.arange(1000), 5)
    sent = passages.packed(0, hashes, docs, np.ones(5000, bool), 1, np.uint64).to_pylist()
    assert np.frombuffer(sent[0]["docs"], np.int64).tolist() == [0, 999] and len(sent[0]["hashes"]) == 8 * 10


def test_passages_of_odd_rows(documents):
    got = passages.cut_passages(documents(odd_rows())).collect()
    assert len(got) == len(odd_rows())
    assert {r.doc_id: r.n_removed for r in got if r.n_removed} == {5: 20_000}
    assert passages.cut_passages(documents([])).count() == 0


def test_secrets_are_found_and_judged(documents):
    # Made-up credentials.
    live, copied = "".join(f"{i:x}a7" for i in range(12)), "0f" * 15
    bare = ["Zq8" * 12, "Yp7" * 12]
    rows = [
        (1, f'é token = "{live}" end', None, "a"),
        (2, f"api_key: {copied} and {bare[0]} PASSWORD=short", None, "a"),
        (3, f"secret={copied} {bare[1]}", None, "b"),
        (4, f"AKIA{'Q' * 16} {bare[1]} token=token = abcdefgh", None, "c"),
        (5, None, None, None),
        (6, "nothing", None, "a"),
        (6, "nothing", None, "a"),
        (7, f"passwd='{live}'", None, "a"),
        (7, f"passwd='{live}'", None, "a"),
    ]
    got = defaultdict(list)
    for r in secrets.find_secrets(documents(rows)).collect():
        got[r.doc_id].append([(secrets.PATTERNS[s.kind][0], s.start, s.end, s.live) for s in sorted(r.spans)])
    assert len(got[6]) == len(got[7]) == 2 and got[5] == [[]] and got[6] == [[], []]
    text = rows[0][1]
    assert got[1][0][0] == ("assign", 2, text.index(live) + len(live), True)
    assert ("hex", 9, 39, False) in got[2][0]
    assert [s[0] for s in got[2][0]].count("bare") == 1  # only this owner has it
    assert "bare" not in [s[0] for s in got[3][0]]  # two owners share it
    assert [s[0] for s in got[4][0]] == ["access"]


def test_copy_of_a_text_by_another_owner_is_no_example(documents):
    # Made-up credentials.
    live, example = "Xw5" * 12, "Vt4" * 12
    rows = [(1, f"a {live}", None, "a"), (2, f"a {live}", None, "b"), (3, f"c {example}", None, "a"), (4, f"d {example}", None, "b")]
    got = {r.doc_id: [(s.owners, s.repositories, s.live) for s in r.spans] for r in secrets.find_secrets(documents(rows)).collect()}
    assert got == {1: [(1, 1, True)], 2: [(1, 1, True)], 3: [], 4: []}


def test_checksum_of_shards_is_unsigned(spark, documents, scratch_dir):
    documents([(1, "é"), (2, None)]).write.parquet(f"{scratch_dir}/documents.parquet")
    got = by_id(sharding.shard_documents(spark, scratch_dir))
    assert (got[1].text_crc32, got[1].size) == (zlib.crc32("é".encode()), 18)
    assert (got[2].text_crc32, got[2].size) == (0, 16)


def test_small_kept_tables_have_few_files(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    links = spark.range(400).selectExpr("id div 2 * 2 as a", "id div 2 * 2 + 1 as b")
    spark.conf.set(setting, "false")
    try:
        found = connected_components(links)
    finally:
        spark.conf.set(setting, "true")
    assert sorted(map(tuple, found.collect())) == [(i, i // 2 * 2) for i in range(400)]
    assert len(found.inputFiles()) == 1
