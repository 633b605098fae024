"""The text operators against brute force, on rows made up for these tests."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import (
    decontamination,
    language_model,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    sharding,
    similarity_join,
    toxicity,
    warc,
)

SCHEMA = "doc_id long, text string, node string, _kept string, size string, bytes string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the quick brown fox jumps over a lazy dog while seven wizards mix strong potions near an old mill".split()


def prose(seed, n):
    random = np.random.default_rng(seed)
    return " ".join(f"{random.choice(PROSE)}{random.integers(60)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    edited = base.split()
    edited[60] = "changed"
    texts = [None, "", " \t\n ", "one", "two words", "Ünï çödé", base, base, base.upper(), " ".join(edited), base + " more"]
    texts += [prose(k, 40 + 7 * k) for k in range(2, 12)] + [prose(99, 20_000), "same line\n" * 80, "a b c " * 40]
    # Made up for the test: no real credentials.
    texts += ['password: "abcdef123"', "token=abc secret=token:abcdef", "é AKIA" + "Q7" * 8 + " " + "0a" * 14]
    return texts


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)] + [(None, "no id", None, None, None, None), (6, texts[6], "x", "x", "x", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_text_statistics_match_brute_force(docs):
    for r, text in [(r, r.text) for r in quality_rules.text_statistics(docs).collect()]:
        found, places = WORD.findall(text or ""), defaultdict(list)
        for i in range(len(found) - 2):
            places[tuple(found[i : i + 3])].append(i)
        covered = {j for v in places.values() if len(v) > 1 for i in v for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(covered)
        assert (r._n_words, r._word_chars, r._n_dup_lines, r._n_repeat_words) == want


def test_rules_keep_columns_and_order_does_not_matter(docs):
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {6, 7, 20} <= ids and not ids & {0, 1, 2, 3, 22, 23}
    rules = quality_rules.default_rules()
    measured = quality_rules.text_statistics(docs)
    one, other = (measured.select("doc_id", quality_rules.passes(rules, o).alias("kept")).collect() for o in (list(rules), list(rules)[::-1]))
    assert sorted(map(str, one)) == sorted(map(str, other))


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_similarity_join_matches_all_pairs(docs, texts, n, percent):
    sets = {}
    for i, t in enumerate(texts):
        w = words(t)
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    for r in similarity_join.similar_documents(docs, n, percent).collect():
        want = (len(sets[r.doc_id]), root[r.doc_id]) if r.doc_id is not None else (1, None)
        assert (r.n_shingles, r.component_id) == want
    kept = similarity_join.one_of_each_group(docs, n, percent)
    assert kept.columns == docs.columns and 7 not in {r.doc_id for r in kept.collect()}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similarity_join_of_large_groups_matches_all_pairs(spark, n, percent):
    base, passage = prose(70, 150).split(), prose(71, 60)
    made = {}
    for k in range(160):  # near copies with up to five changed words, many just too far apart
        copy = list(base)
        for edit in range(k % 6):
            copy[(37 * k + 29 * edit) % len(copy)] = f"changed{k}x{edit}"
        made[k] = " ".join(copy)
        made[1000 + k] = f"{prose(2000 + k, 90)} {passage}"
    rows = [*made.items(), (None, made[0]), (7, "another text of an id given twice " + prose(72, 40))]
    found = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), n, percent)

    sets = {i: {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} for i, w in ((i, t.split()) for i, t in made.items())}
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and component[i] != component[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    assert 1 < len({component[i] for i in range(160)}) < 160
    expected = {(i, len(s), component[i]) for i, s in sets.items()}
    found = {tuple(r) for r in found.collect()}
    assert expected <= found and len(found - expected) == 2


def test_secret_spans_match_regular_expressions(docs):
    for r in secrets.find_secrets(docs).join(docs, "doc_id").select("text", "spans").collect():
        want = []
        for k, rule in enumerate(secrets.RULES):
            want += [(m.start(), k, m.end()) for m in re.finditer(rule.pattern, r.text or "") if m.end(rule.group) - m.start(rule.group) >= rule.least]
        assert [(s.start, s.kind, s.end) for s in r.spans] == [(a, secrets.RULES[k].kind, b) for a, k, b in sorted(want)]
    text = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert text[24] == "<assign>\"" and "AKIA" not in text[26] and text[5] == "Ünï çödé"


def test_packing_holds_each_token_once(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = docs.union(docs.sparkSession.createDataFrame([(50, "  a\n\n b \n c's  ,,\x00 <|endoftext|>x ", "", "", "", "")], SCHEMA))
    pieces = packing.pack_documents(odd.where("doc_id IS NOT NULL AND doc_id <> 6").coalesce(1), packing.default_tokenizer()).collect()
    text, tokens, ends = dict(enumerate(texts)) | {50: "  a\n\n b \n c's  ,,\x00 <|endoftext|>x "}, defaultdict(bytes), Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(tokens[p.doc_id]) == 4 * p.start and len(p.ids) == 4 * p.length
        tokens[p.doc_id] += bytes(p.ids)
    for k, ids in tokens.items():
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text[k] or "", add_special_tokens=False).ids, packing.END]
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert sorted(ends.values())[1:] == [packing.WINDOW] * (len(ends) - 1)


def test_words_of_all_texts_are_encoded_together(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made up for the test: white space, control strings and endings that could join with the next word.
    odd = ["", " ", "a ", " a", "a  b", "x\n y", "x \ny", "a\n", "a\x1f b", "é\u3000 ü\xa0", "it's <|endoftext|> b<|endoftext|>", "日本 語 🙂 🙂"]
    tokenizer = packing.WordwiseTokenizer(packing.default_tokenizer())
    ids, bounds = tokenizer.encode_column(pa.array(odd))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in odd]
    assert [len(x) for x in tokenizer.encode_column(pa.array([], pa.string()))] == [0, 1]

    calls, encode = [], tokenizer._ids
    monkeypatch.setattr(tokenizer, "_ids", lambda part: calls.append(part) or encode(part))
    tokenizer.encode_column(pa.array([f"text of {k} words" for k in range(100)]))
    assert len(calls) == 100


def test_white_space_of_any_length_is_encoded():
    found = packing.wordwise_tokenizer(packing.default_tokenizer()).encode(["x" + " " * 1_200_000 + "y", "x  y"])
    assert len(found[0]) == 1_200_001 and found[0][0] == found[1][0] and found[0][-1] == found[1][-1]


def test_packing_brings_related_documents_of_all_partitions_together(spark, monkeypatch):
    random = np.random.default_rng(4)
    # Numbers made up for the test stand for each topic's own terms.
    topics = [[f"{random.integers(100, 999)}" for _ in range(12)] for _ in range(16)]
    rows = [(i, " ".join([*topics[i % 16], *random.choice(PROSE, 20)])) for i in range(640)]
    random.shuffle(rows)
    monkeypatch.setattr(packing, "SHARD_TOKENS", 6000)
    docs = spark.createDataFrame([(int(i), str(t)) for i, t in rows], "doc_id long, text string").repartition(4)
    shards = defaultdict(set)
    for p in packing.pack_documents(docs, packing.default_tokenizer(), 256).collect():
        shards[p.doc_id % 16].add(p.sequence_id >> 40)
    assert len(set().union(*shards.values())) > 3
    assert sum(map(len, shards.values())) < 2 * len(topics)


def test_packing_fills_a_window_with_related_documents_while_there_are_any():
    documents = [np.arange(10, dtype=np.uint32) + 100 * (k % 2) for k in range(100)]
    topics = defaultdict(set)
    for k, _, _, sequence, _ in packing.pack(documents, 500):
        topics[sequence].add(k % 2)
    assert topics == {0: {0}, 1: {1}}


def test_language_model_base_scores_are_exact(docs, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 40)  # so that most words are joined
    rows = docs.collect()
    counts = Counter(w for r in rows for w in [*words(r.text), None])
    whole = sum(counts.values()) + 0.1 * (len(counts) + 1)
    want = sorted((len(words(r.text)) + 1, round(sum(math.log10((counts[w] + 0.1) / whole) for w in [*words(r.text), None]), 3)) for r in rows)
    got = language_model.score_texts(docs, docs).collect()
    assert sorted((r.n_tokens, round(r.base_score, 3)) for r in got) == want
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in got)


def test_language_model_knows_pairs_seen_once(spark):
    training = spark.createDataFrame([("red fox",), ("old mill",)], "text string")
    asked = spark.createDataFrame([(1, "red fox"), (2, "red mill")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(asked, training).collect()}
    assert score[1] > score[2] + 0.3


def test_language_model_scores_do_not_depend_on_the_filter_size(docs, monkeypatch):
    def scores():
        return sorted((r.n_tokens, r.n_known, r.score) for r in language_model.score_texts(docs, docs).collect())

    whole = scores()
    monkeypatch.setattr(language_model, "FILTER_BITS", 1 << 15)  # room for a small part of the n-grams
    for common in (language_model.COMMON_WORDS, 40):
        monkeypatch.setattr(language_model, "COMMON_WORDS", common)
        for (n, known, score), got in zip(whole, scores(), strict=True):
            assert got[:2] == (n, known) and abs(got[2] - score) < 0.02 * n


def test_leaks_are_found_with_edits_and_clean_texts_left(spark):
    item = prose(5, 40)
    edited = item.replace(item.split()[20], "swapped", 1)
    rows = [(1, prose(6, 300) + " " + item.upper() + " " + prose(7, 100)), (2, "é\n" + edited), (3, prose(8, 500)), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found.keys() == {1, 2} and found[1].edits == 0 < found[2].edits
    assert rows[0][1][found[1].start : found[1].end].lower() == item
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {3, 4, 5}


def test_leaks_are_found_in_any_case_of_accented_letters(spark):
    item = "là-bas, l'été dernier, une straße très étroite où même ἀρχῆς λόγος était gravé près du château"
    text = "ǰ İ ß é  " + item.upper() + " fin"  # the first letters change their length when folded
    docs = spark.createDataFrame([(1, text), (2, "É" * 200)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    (found,) = decontamination.find_leaks(docs, benchmark).collect()
    assert (found.doc_id, found.edits, text[found.start : found.end]) == (1, 0, item.upper())


def test_every_copy_of_an_item_in_a_document_is_found(spark):
    short, long = prose(5, 8), prose(6, 300)
    text = f"{short} {short} {prose(7, 90)} {short.replace(short.split()[4], 'x' + short.split()[4])} {long}"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(8, short), (9, long)], "item_id long, text string")
    found = sorted((r.item_id, r.start, r.edits) for r in decontamination.find_leaks(docs, benchmark).collect())
    third = len(f"{short} {short} {prose(7, 90)} ")
    assert found == [(8, 0, 0), (8, len(short) + 1, 0), (8, third, 1), (9, text.index(long), 0)]


def test_leaks_match_the_alignment_of_every_place():
    random = np.random.default_rng(5)
    items = [prose(60 + k, 12) + " " + "-" * (40 * k) + " end" for k in range(4)]
    index = decontamination.BenchmarkIndex(list(enumerate(items)))
    for trial in range(40):
        copy = list(items[trial % 4])
        for _ in range(random.integers(0, 9)):
            copy[random.integers(len(copy))] = random.choice(["", "q", "--"])
        text = f"{prose(trial, 30)} {'-' * random.integers(300)} {''.join(copy)} {prose(trial + 99, 30)}"
        data, _ = decontamination.plain(np.frombuffer(text.encode(), np.uint8))
        found = {k: edits for k, _, _, edits in index.find(data)}
        for k, item in index.items:
            fewest = int(decontamination.edit_row(item, data, free_start=True).min())
            assert found.get(k) == (fewest if fewest <= decontamination.edits_allowed(len(item)) else None)


def test_long_runs_of_one_character_are_searched_in_parts():
    index = decontamination.BenchmarkIndex([(1, prose(3, 15) + "-" * 200)])
    data, _ = decontamination.plain(np.frombuffer(("-" * 200_000 + prose(3, 15) + "-" * 100_000).encode(), np.uint8))
    assert index.find(data) == [(0, 200_000, 200_000 + len(index.items[0][1]), 0)]


def test_shards_are_even_and_copies_stay_together(spark):
    rows = [(i, f"text {i % 400} " * 20) for i in range(1200)] + [(5000 + i, "hot " * 60) for i in range(600)] + [(None, None)]
    got = sharding.document_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    text, shards, slots, sizes = dict(rows), defaultdict(set), defaultdict(list), Counter()
    for r in got:
        shards[text[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for t, s in shards.items() if not t or t[0] != "h") and len(got) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_smallest_capacity_matches_trying_all_cuts():
    random = np.random.default_rng(3)
    for _ in range(50):
        sizes = random.integers(1, 30, random.integers(3, 9)).tolist()
        best = min(max(sum(sizes[:i]), sum(sizes[i:j]), sum(sizes[j:])) for i in range(len(sizes) + 1) for j in range(i, len(sizes) + 1))
        a, b = sharding.minimax_cuts(sizes, 3)
        assert max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) == sharding.smallest_capacity(sizes, 3) == best


def test_archive_round_trip_with_revisits(spark, tmp_path):
    copy = "<p>é</p>" * 200
    rows = [(1, "http://a/ b\r\nc", copy), (2, None, copy), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (7, "http://f", copy), (None, "http://g", copy)]
    folder = str(tmp_path / "archive")
    manifest = warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, file_bytes=500)
    assert manifest.count() > 1 and manifest.agg(F.sum("records")).first()[0] == len(rows)
    for r in warc.read_archive(spark, folder).collect():
        html = (next(h for i, _, h in rows if i == r.page_id) or "").encode()
        revisit = r.page_id in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert revisit or bytes(r.payload) == html


@pytest.mark.parametrize("job,label", [(toxicity.document_toxicity, "toxic"), (quality_classifier.document_quality, "quality")])
def test_classifiers_on_held_out_documents(spark, data_root, job, label):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = job(docs, labels).where("held_out").join(labels, "doc_id")
    right, caught = scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.avg(F.when(F.col(label) == 1, F.col("predicted")))).first()
    assert right > 0.97 and caught > 0.85


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    for job in (quality_rules.quality_verdicts, packing.document_sequences, language_model.document_scores, secrets.document_secrets, sharding.document_shards, similarity_join.document_components):
        assert job(none).count() == 0
    pages = none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))
    assert warc.archived_pages(pages).count() == 0
    labels = none.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))
    assert toxicity.document_toxicity(docs, labels).count() == docs.count()
    assert quality_classifier.document_quality(docs, labels).count() == docs.count()
