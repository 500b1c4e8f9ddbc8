"""Corpus operators against plain versions on small tables built here."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelens.llm import bpe, byte_tokens, contamination, minhash, quality, sharding, simhash, substrings, token_files, token_store, toxicity
from ratelens.llm.labels import training_documents
from ratelens.session import new_run_dir

SCHEMA = "doc_id long, text string, source string, row_key long"
WORDS = ["amber", "birch", "cedar", "delta", "ember", "flint", "grove", "heron", "inlet", "jetty", "Kelp", "lärch", "été,", "x1", "..."]


def texts():
    """Made-up texts: copies, near copies, a shared passage, odd white space, null, empty and one long text."""
    rng = random.Random(3)
    def prose(n):
        return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))

    passage, base = prose(60), prose(200)
    out = [None, "", " \t\n", "one", "one  two three", "<|endoftext|> it's  odd \n\n text ", base, base, base.replace("amber", "ambers", 1)]
    out += [f"{prose(20)} {passage}\n{prose(15)}" for _ in range(4)] + [prose(n) for n in (34, 35, 36, 5000)] + ["again " * 80]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 3 else "a", 1) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_passages_match_counting_every_window(docs, empty):
    words = {i: (text or "").encode().split() for i, text in enumerate(texts())}
    windows = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = by_id(substrings.remove_repeated_passages(docs))
    for i, own in words.items():
        gone = [any(windows[tuple(own[k : k + 35])] > 1 for k in range(max(0, at - 34), min(at, len(own) - 35) + 1)) for at in range(len(own))]
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(own), sum(gone))
        assert (got[i]["text"] or "").encode().split() == [word for word, out in zip(own, gone, strict=True) if not out]
        assert got[i]["row_key"] == 1
        if not any(gone):
            assert got[i]["text"] == texts()[i]
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_a_line_in_many_texts_is_dealt_out(spark, monkeypatch):
    rng = random.Random(11)
    line, passage = (" ".join(f"{kind}{i}" for i in range(n)) for kind, n in (("line", 12), ("own", 30)))
    words = lambda: " ".join(str(rng.randrange(10**9)) for _ in range(30))
    texts = [f"{words()} {line} {words()}" for _ in range(300)] + [f"{words()} {line} {passage}" for _ in range(3)]
    table = spark.createDataFrame(list(enumerate(texts)), "row_key long, text string").repartition(3)
    assert substrings._seeds(table, 35, 40).groupBy("anchor").count().agg(F.max("count")).first()[0] < 40

    def places(common):
        found = substrings.repeated_windows(table, common=common).collect()
        return {(row["row_key"], row["first"] + i) for row in found for i in range(row["n"])}

    expected = {(key, at) for key in (300, 301, 302) for at in range(30, 38)}
    assert places(40) == places(1 << 60) == expected
    monkeypatch.setattr(substrings, "_MAX_COMMON", 1)  # only anchors with more than half of all rows
    assert len(substrings._common_anchors(table, 35, 2)) <= 1 and places(2) == expected


def test_near_duplicate_groups_match_all_pairs(docs, empty):
    prints = {i: simhash.fingerprint(text) & (1 << 64) - 1 for i, text in enumerate(texts())}
    group = dict.fromkeys(prints)
    for start in prints:
        if group[start] is None:
            todo, group[start] = [start], start
            while todo:
                one = todo.pop()
                for other in prints:
                    if group[other] is None and (prints[one] ^ prints[other]).bit_count() <= 3:
                        group[other] = start
                        todo.append(other)
    got = by_id(simhash.near_duplicate_groups(docs))
    assert {i: row["component_id"] for i, row in got.items()} == group
    assert prints[0] == prints[1] == prints[2] == 0
    assert simhash.near_duplicate_groups(empty).count() == 0
    kept = {row["doc_id"] for row in simhash.drop_near_duplicates(docs).collect()}
    assert kept == set(group.values())


def test_one_row_of_each_group_stays(spark):
    one, other = "a text that is here twice and once more", "something else altogether under the same number"
    rows = [(5, one, "x"), (5, one, "y"), (7, one, "x"), (7, other, "z"), (None, other, "x"), (None, "alone without a number", "x"), (9, None, "x"), (9, "", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    got = sorted(((row["doc_id"], row["text"] or None) for row in kept.collect()), key=str)
    assert got == sorted([(5, one), (7, other), (None, "alone without a number"), (9, None)], key=str)


def test_near_pairs_find_all_distances(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), n)) for v in values for n in (1, 2, 3, 4)]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    got = {tuple(row) for row in simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "v long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_bpe_gives_the_library_ids_and_text(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.load_bpe(path)
    got = by_id(bpe.encode_documents(docs, own))
    digests = by_id(bpe.round_trip_digests(docs, own))
    for i, text in enumerate(texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i]["ids"] == ids
        assert own.decode(ids) == decoded
        assert digests[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.encode_documents(empty, own).count() == 0


def test_byte_tokenizer_gives_all_ids_end_to_end():
    path = tokenizer_path("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), byte_tokens.load_byte_tokenizer(path)
    pieces = [" one", "two", "", " ", " \u2003x", " lärch,", " " + "long" * 60, "\n", *[f" word{i}" for i in range(150)]]
    for asked in (pieces, pieces[1:4], pieces[:1]):
        ids, sizes = own.encode(asked)
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode(piece, add_special_tokens=False).ids for piece in asked]


def test_token_store_round_trip(spark, docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    library, folder = Tokenizer.from_file(path), new_run_dir(spark, "test-tokens")
    token_store.write_tokens(docs, folder, byte_tokens.load_byte_tokenizer(path))
    wanted = [library.encode(text or "", add_special_tokens=False).ids + [2] for text in texts()]
    got, start = by_id(token_store.token_digests(spark, folder)), 0
    for i, ids in enumerate(wanted):
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids))
        start += len(ids)
    keys = spark.createDataFrame([(3,), (8,), (10**6,), (-5,), (None,)], "doc_id long")
    assert {r["doc_id"]: r["ids"] for r in token_store.fetch_tokens(keys, folder).collect()} == {3: wanted[3], 8: wanted[8]}
    nothing = new_run_dir(spark, "test-tokens")
    token_store.write_tokens(empty, nothing, byte_tokens.load_byte_tokenizer(path))
    assert token_store.token_digests(spark, nothing).count() == 0


def test_token_store_finds_every_row_of_a_key(spark):
    path, long = tokenizer_path("byte_bpe_50k.json"), "again " * 800_000  # so that one key fills two shards
    rows, folder = [(1, "a"), (4, "one text"), (4, "quite another one"), (4, long), (4, None), (9, "z")], new_run_dir(spark, "test-tokens")
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), folder, byte_tokens.load_byte_tokenizer(path))
    library = Tokenizer.from_file(path)
    wanted = [(key, library.encode(text or "", add_special_tokens=False).ids + [2]) for key, text in sorted(rows, key=lambda row: (row[0], row[1] or ""))]
    expected, start = [], 0
    for key, ids in wanted:
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, token_store.token_digests(spark, folder).collect())) == expected
    found = token_store.fetch_tokens(spark.createDataFrame([(4,), (5,)], "doc_id long"), folder).collect()
    assert sorted((row["doc_id"], row["ids"]) for row in found) == sorted(pair for pair in wanted if pair[0] == 4)


def _documents(tokens, separator):
    expected, start = [], 0
    for place, token in enumerate([*tokens, separator] if tokens and tokens[-1] != separator else tokens):
        if token == separator:
            expected.append((len(expected), start, place - start))
            start = place + 1
    return expected


@pytest.fixture(params=[None, ("7b", "2")])
def range_bytes(spark, request):
    """Files read whole, and in ranges of a few bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.execution.arrow.maxRecordsPerBatch"]
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, request.param or before, strict=True):
        spark.conf.set(name, value)
    yield request.param
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


@pytest.mark.parametrize(("separator", "width"), [(9, 2), (10 + (10 << 8), 2), (9 << 8, 4)])
def test_separator_scan(spark, tmp_path, separator, width, range_bytes):
    rng = random.Random(separator)
    # These ids hold the separator's bytes across their borders, and the byte at which files are cut.
    others = [1, 10, 11, 10 << 8, 9 << 8, 9, 2570, 65535, 0]
    ids = [i for i in others if i != separator]
    cases = [[[1, separator, 3, separator, separator, 4, 5]], [[1, 2], [4, separator, 5], [], [6, separator]], [[separator]], [[]]]
    cases += [[[rng.choice([separator, *ids]) for _ in range(rng.randrange(40))] for _ in range(3)] for _ in range(2)]
    for number, files in enumerate(cases):
        folder = tmp_path / f"case-{number}"
        folder.mkdir()
        for name, tokens in enumerate(files):
            (folder / f"part-{name}").write_bytes(np.array(tokens, f"<u{width}").tobytes())
        got = token_files.document_lengths(spark, str(folder), separator, width)
        assert sorted(map(tuple, got.collect())) == _documents([i for tokens in files for i in tokens], separator)


def test_fingerprints_estimate_shared_shingles(docs, empty):
    def shingles(text):
        words = text.encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    got, all_texts = by_id(minhash.compare_with_next(docs)), [text or "" for text in texts()]
    for i, text in enumerate(all_texts):
        following = all_texts[(i + 1) % len(all_texts)]
        edited = minhash.splice(text, following)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for other, column in ((edited, "near_edited"), (following, "near_next")):
            a, b = shingles(text), shingles(other)
            assert abs(got[i][column] - len(a & b) / len(a | b)) < 0.15
    assert got[6]["fingerprint"] == got[7]["fingerprint"] and got[6]["near_next"] == 1
    assert minhash.compare_with_next(empty).count() == 0


def test_shards_hold_every_row_once(spark, docs, empty):
    folder = new_run_dir(spark, "test-shards")
    sharding.write_shards(docs, folder, shards=4, bucket_bytes=2000)
    rows = spark.read.parquet(folder).withColumn("grown", sharding.shard_of(F.col("doc_id"), 5)).collect()
    assert {row["doc_id"]: row["text"] for row in rows} == dict(enumerate(texts()))
    assert all(row["grown"] in (row["shard"], 4) for row in rows)
    for shard in {row["shard"] for row in rows}:
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    sharding.write_shards(empty, new_run_dir(spark, "test-shards"))


def test_every_bucket_is_shuffled_by_its_own_task(spark, docs):
    folder = new_run_dir(spark, "test-shards")
    mapped = docs.withColumn("extra", F.when(F.col("doc_id") % 2 == 0, F.create_map(F.lit("k"), "text")))
    sharding.write_shards(mapped.union(mapped.withColumn("doc_id", F.lit(None).cast("long"))), folder, shards=3, bucket_bytes=3000)
    stored = spark.read.parquet(folder)
    assert stored.count() == 2 * len(texts()) and stored.where("doc_id IS NULL").select("shard").distinct().count() == 1
    assert len(stored.inputFiles()) > 6  # tasks write files of their own
    assert all(row["extra"] == (None if row["doc_id"] % 2 else {"k": row["text"]}) for row in stored.where("doc_id IS NOT NULL").collect())


def test_benchmark_items_are_found_with_edits(spark, docs, empty):
    item = "The quick brown fox jumps over the lazy dog while seven wizards box with jolly clever quails near Zürich."
    other = "An entirely different question about the boiling point of water at high altitude in winter."
    found = [item, item.upper().replace(" ", "*** "), item.replace("brown", "brwn").replace("seven", "sevven"), "x " * 50 + item + " y"]
    clean = [item[: len(item) // 2], other[:40], "", None]
    table = spark.createDataFrame(list(enumerate(found + clean)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "?!")], "item_id long, text string")
    got = by_id(contamination.find_benchmark_items(table, items))
    assert {i: row["item_id"] for i, row in got.items()} == dict.fromkeys(range(4), 7)
    assert [got[i]["distance"] for i in range(4)] == [0, 0, 2, 0]
    assert found[3][got[3]["start"] : got[3]["stop"]] == item[:-1]
    assert contamination.drop_contaminated(table, items).count() == 4
    assert contamination.find_benchmark_items(empty, items).count() == 0
    assert contamination.find_benchmark_items(table, items.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 60])
def test_contaminated_rows_go_whatever_their_id(spark, block_bytes):
    item, other = "Which of these seven rivers is the longest one?", "How many legs do eleven spiders have together?"
    rows = [(None, f"so: {item}", 1), (None, "clean", 2), (4, f"{other} None", 3), (4, "clean too", 4), (5, None, 5), (6, item, 6)]
    table = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, item), (2, other)], "item_id long, text string")
    kept = contamination.drop_contaminated(table, items, block_bytes=block_bytes)
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=lambda row: row[2]) == [rows[1], rows[3], rows[4]]


def test_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            before, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
        assert contamination.best_end(item, text) == (min(row), row.index(min(row)))


def _held_out_accuracy(spark, folder, scores, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    return scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    assert _held_out_accuracy(spark, folder, quality.quality_scores(spark, folder), "quality") > 0.98
    assert _held_out_accuracy(spark, folder, toxicity.toxicity_scores(spark, folder), "toxic") > 0.96


def test_classifiers_without_labels(spark, docs, empty):
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    assert quality.keep_good_documents(docs, labels).count() == len(texts())
    assert all(row["score"] < 1e-9 for row in toxicity.add_toxicity(docs, toxicity.train_scorer(docs, labels)).collect())
    assert quality.keep_good_documents(empty, labels.limit(0)).count() == 0


def test_documents_with_disagreeing_labels_are_not_trained_on(spark, docs):
    labels = spark.createDataFrame([(i, label) for i in range(12) for label in ([0, 1] if i % 2 else [1, 1, None])], "doc_id long, quality int")
    rows = training_documents(docs, labels, "quality").collect()
    assert {row["doc_id"]: row["label"] for row in rows} == {i: 1 for i in range(0, 12, 2) if zlib.crc32(str(i).encode()) % 3 != 1}
    assert len(rows) == len({row["doc_id"] for row in rows})


def test_inserted_characters_stay_close():
    # Insults here are test input.
    near = toxicity.kernel(["idxiot", "window"], ["idiot"])
    assert near[0, 0] > 3 * near[1, 0]
    words, _ = toxicity.split_words(pa.array(["you i d i o t there", None, "a b"]))
    assert "idiot" in words.to_pylist()
    assert toxicity.plain_word("St*up.id!!") == "stupid"


def _pipeline_tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(3, 1, 0), (5, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "nothing like this is anywhere in the documents")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_accept_odd_documents(spark, docs, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    _pipeline_tables(spark, str(tmp_path), docs.drop("row_key"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "source", "ids"]


CLASHING = ["label", "quality", "score", "fingerprint", "component", "component_id", "n_words", "n_removed", "row_key", "item_id", "shard", "slot", "key"]


def test_stages_keep_columns_that_share_a_name_with_their_own(spark, docs, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    named = docs.select("doc_id", "text", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in CLASHING])
    _pipeline_tables(spark, str(tmp_path), named.union(named))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", *CLASHING, "ids"]
    rows = result.collect()
    assert len({row["doc_id"] for row in rows}) == len(rows) > 5
    assert all(row[c] == f"{c}{row['doc_id']}" for row in rows for c in CLASHING)


def test_operators_take_repeated_rows_and_clashing_names(spark, docs):
    named = docs.select("doc_id", "text", *[F.lit("own").alias(c) for c in CLASHING])
    twice = named.union(named)
    n, path = len(texts()), tokenizer_path("byte_bpe_50k.json")
    groups = simhash.near_duplicate_groups(twice)
    assert groups.count() == 2 * n and groups.distinct().count() == n
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(n)], "doc_id long, quality int, toxic int")
    scored = quality.add_quality(twice, quality.train_ranker(twice, labels))
    assert scored.where("score BETWEEN 0 AND 1 AND label = 'own'").count() == 2 * n
    assert toxicity.add_toxicity(twice, toxicity.train_scorer(twice, labels)).where("score BETWEEN 0 AND 1").count() == 2 * n
    assert minhash.compare_with_next(twice).count() == 2 * n
    assert bpe.round_trip_digests(twice, bpe.load_bpe(tokenizer_path("word_bpe_49k.json"))).distinct().count() == n
    cut = by_id(substrings.remove_repeated_passages(twice))
    assert all(row["n_removed"] == (row["n_words"] if row["n_words"] >= 35 else 0) for row in cut.values())
    item = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert contamination.find_benchmark_items(twice, item).count() == 2
    folder = new_run_dir(spark, "test-shards")
    sharding.write_shards(twice, folder, shards=3)
    assert spark.read.parquet(folder).where("label = 'own'").count() == 2 * n
    folder = new_run_dir(spark, "test-tokens")
    token_store.write_tokens(twice, folder, byte_tokens.load_byte_tokenizer(path))
    assert token_store.token_digests(spark, folder).count() == 2 * n


def test_edited_items_are_found_wherever_they_stand():
    """Searches against the least distance over the whole text; items and texts are made up."""
    rng = random.Random(12)
    letter = lambda n: "".join(rng.choices("abcdefgh", k=n))
    for _ in range(400):
        item = letter(rng.randrange(13, 90))
        index = contamination.ItemIndex([(1, item)], contamination.ERROR_RATE)
        edited = list(item)
        for _ in range(rng.randrange(index.budget(0) + 2)):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randrange(2)] = rng.choice(["", "x", "yz"])
        text = letter(rng.choice([0, 0, 1, 30])) + "".join(edited) + letter(rng.choice([0, 2, 30]))
        distance, _ = contamination.best_end(item, text)
        found = index.search(text)
        assert (found[0][0] if found else None) == (distance if distance <= index.budget(0) else None)
