"""The text operators against brute-force versions on small rows. All texts, pages and
labels here are made up for the tests."""

import hashlib
import random
import string

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from seriesflow.llm import archives, exact_copies, languages, mixing, near_copies, packing, phrases, quality
from seriesflow.llm import repeated_passages
from seriesflow.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed, letters=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def edited(text, changes, seed):
    rng, parts = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(parts)), changes):
        parts[i] = f"new{seed}x{i}"
    return " ".join(parts)


BASE = " ".join(words(200, 1))
TEXTS = [
    None, "", " \n ", "one", "two words", "Two  Words", BASE, BASE, BASE.upper(), BASE + "  ", "漢字" * 60,
    *[edited(BASE, k, s) for s, k in enumerate([1, 1, 2, 3, 4, 5, 6, 9])],
    " ".join(words(9000, 2)), "a" * 5000, "\n".join(" ".join(words(12, i)) for i in range(30)), "é" * 300 + BASE[:400],
]


def documents(spark, texts=TEXTS, extra=True):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    # names that the operators also use inside
    return df.withColumns({c: F.lit(1) for c in ("key", "block", "slot", "n", "id", "component")}) if extra else df


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_archives_return_what_was_written(spark, tmp_path):
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = ["x" * 150, "x" * 150, record * 3, "a WARC/1.0\r\n b", None, "", "WARC/1.0\r\n" * 30, "y" * 99, "y" * 99, "é" * 80, record * 3]
    df = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i} b\r\n", p, i) for i, p in enumerate(pages)], "page_id long, url string, html string, offset int")
    archives.write_archives(df.coalesce(2), str(tmp_path / "warc"))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        for limit in (before, "500"):  # whole files, and splits within records
            spark.conf.set(size, limit)
            found = rows(archives.read_archives(spark, str(tmp_path / "warc")), "record_id")
            assert len(found) == len(pages)
            for i, p in enumerate(pages):
                data = (p or "").encode()
                first = pages.index(p) if len(data) >= 100 else i
                r = found[f"<urn:page:{i}>"]
                assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
                assert (r["record_type"], r["refers_to"]) == (("response", None) if first == i else ("revisit", f"<urn:page:{first}>"))
    finally:
        spark.conf.set(size, before)


def test_likeness_follows_the_shared_part():
    codes = phrases.Codes()
    a, b, c = (" ".join(words(600, s)) for s in (1, 2, 3))
    mark = lambda t: phrases.fingerprint_of(t, codes)
    near = [phrases.likeness(mark(a), mark(a[: len(a) * k // 4] + b[len(a) * k // 4 :])) for k in range(5)]
    assert near == sorted(near) and near[4] == 1.0 and near[0] < 0.1
    assert phrases.likeness(mark(a), mark(c)) < 0.1
    assert mark(None) == mark("") == "" and phrases.likeness("", "") == 1.0 and phrases.likeness("", mark(a)) == 0.0
    exact = lambda x, y: len(x & y) / len(x | y)
    half = a[: len(a) // 2] + b[len(b) // 2 :]
    assert abs(phrases.likeness(mark(a), mark(half)) - exact(phrases.phrases(a, codes), phrases.phrases(half, codes))) < 0.15


def test_near_copies_equal_brute_force(spark):
    def runs(text):
        w = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [runs(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = rows(near_copies.near_copies(documents(spark)))
    assert [(found[i]["n_shingles"], found[i]["component_id"]) for i in range(len(TEXTS))] == [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("small, large, extra", [(855, 1000, 2), (858, 1000, 3), (852, 1000, 1), (850, 1000, 0), (950, 1000, 40)])
def test_registers_never_rule_out_a_nearly_contained_set(small, large, extra):
    # `extra` runs of the smaller set are not in the larger one
    rng, shared = np.random.default_rng(4), small - extra
    assert 100 * shared >= 85 * (large + extra)
    sets = [rng.integers(0, 1 << 63, large + extra, dtype=np.uint64) for _ in range(100)]
    a, b = (np.array([near_copies.registers(x[part]) for x in sets]) for part in (slice(large), slice(large - shared, None)))
    n_a, n_b = np.full(100, float(large)), np.full(100, float(small))
    assert near_copies.plausible(a, b, n_a, n_b).all() and near_copies.plausible(b, a, n_b, n_a).all()


def test_registers_merge():
    runs = near_copies.shingles(BASE, near_copies.WordCodes())
    whole = near_copies.registers(runs)
    assert (np.maximum(near_copies.registers(runs[:90]), near_copies.registers(runs[60:])) == whole).all()


def test_repeated_passages_equal_brute_force(spark):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), kept)
    found = rows(repeated_passages.remove_repeated_passages(documents(spark)))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for i, r in found.items()} == want


def test_passages_across_segments_match(monkeypatch):
    data = " ".join(words(300, 4)).encode()
    whole = {tuple(x[:2]) for x in repeated_passages.stretches(data).T}
    monkeypatch.setattr(repeated_passages, "SEGMENT", 500)
    cut = {tuple(x[:2]) for x in repeated_passages.stretches(data).T}
    assert len(whole & cut) > 0.8 * len(whole)  # only stretches at a border are cut


def test_windows_are_dealt_into_shares():
    texts = [" ".join(words(60, 3)), "short"]  # rows may repeat a doc_id with a shorter text
    frame = pd.DataFrame({"doc_id": 7, "text": texts, "open": [[{"first": 5, "last": 150}]] * 2})
    shares = [pd.concat(repeated_passages._windows(iter([frame]), i)) for i in range(repeated_passages.SHARES)]
    assert all(0 < len(share) < 100 for share in shares)
    assert sorted(pd.concat(shares)["first"]) == list(range(5, 151))
    assert not list(repeated_passages._windows(iter([frame[1:]]), 0))


def test_first_places_are_found_without_sorting(spark):
    ids = [-(2**63), -1, 0, 2**40, 2**63 - 1]
    docs = spark.createDataFrame([(i, BASE) for i in reversed(ids)], "doc_id long, text string")
    found = rows(repeated_passages.remove_repeated_passages(docs))
    assert {i: r["n_removed"] for i, r in found.items()} == {i: 0 if i == ids[0] else len(BASE) for i in ids}
    places = spark.range(10).select(F.col("id").alias("doc_id"), F.lit(3).alias("first"), (F.col("id") % 2).alias("window"))
    least = places.groupBy("window").agg(F.min(repeated_passages._place()))
    plan = least._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_quality_finds_bad_passages_in_held_out_documents(spark):
    good = [" ".join(words(random.Random(i).randint(60, 400), i)) for i in range(400)]
    bad = [g[: len(g) // 2] + " SPAM!! " * 90 if i % 2 else g for i, g in enumerate(good)]
    docs = documents(spark, bad)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(None, 1), (1000, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs.withColumn("out", quality.held_out()), quality.fit_quality(docs, labels))
    tested = [r for r in scored.filter("out").collect()]
    assert len(tested) > 100 and np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in tested]) > 0.97
    same = quality.fit_quality(docs, labels.limit(0))
    assert {round(r["score"], 6) for r in quality.score_quality(documents(spark), same).collect()} == {0.5}


def test_every_stretch_of_the_mixture_is_within_a_block_of_its_weights():
    rng = random.Random(5)
    for _ in range(20):
        weights = {str(i): rng.random() + 0.01 for i in range(rng.randint(1, 8))}
        parts = mixing.parts_of_frame(weights, 128)
        for s, slots in mixing.frame_slots(parts).items():
            due = np.arange(129) * parts[s] / 128
            assert abs(np.searchsorted(slots, np.arange(129)) - due).max() < 1
        blocks = {s: rng.randint(0, 2000) for s in weights}
        schedule = mixing.plan(blocks, weights, 128)
        taken = np.concatenate([schedule.slots(s, np.arange(n)) for s, n in blocks.items() if n] or [np.empty(0)])
        assert (np.sort(taken) == np.arange(len(taken))).all()


@pytest.mark.parametrize("others, share", [(19, 0.2029), (299, 1 / 3), (2, 0.9)])
def test_a_long_mixture_keeps_to_the_weights_as_given(others, share):
    weights = {"hot": share} | {str(i): (1 - share) / others for i in range(others)}
    blocks = {s: int(40_000 * w) + 5 for s, w in weights.items()}
    schedule = mixing.plan(blocks, weights)
    for s, w in weights.items():
        slots = schedule.slots(s, np.arange(int(39_000 * w)))
        assert abs(np.arange(len(slots)) - slots * w).max() < 2


def test_mixing_keeps_every_row(spark):
    docs = documents(spark)
    docs = docs.unionByName(docs.limit(3))
    mixed = mixing.mix_sources(docs, {"s0": 0.5, "s1": 0.5}, block=1000)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))


@pytest.mark.parametrize("block", [3, 2048])
def test_exact_copies_equal_brute_force(spark, block):
    bare = ["".join((t or "").split(" ")).replace("\n", "") for t in TEXTS]
    found = rows(exact_copies.exact_copies(documents(spark), block))
    for i, text in enumerate(bare):
        group = [j for j, other in enumerate(bare) if other == text]
        keep = max(group, key=lambda j: (len(TEXTS[j] or ""), -j))
        r = found[i]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(group), keep == i)
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_packing_gives_back_every_token(spark):
    docs = documents(spark)
    layout = packing.pack_documents(docs, capacity=512)
    tokenizer = packing.word_tokenizer(packing.tokenizer_definition()).tokenizer
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    packed = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.packed_sequences(docs, layout, capacity=512).collect()}
    assert max(map(len, packed.values())) <= 512
    assert sum(map(len, packed.values())) == sum(map(len, ids.values()))
    for r in layout.collect():
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert packed[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == own
    assert len(packed) <= -(-sum(map(len, ids.values())) // 512) + 1


def test_open_sequences_are_merged_up_the_tree(spark):
    pieces = spark.range(64, numPartitions=16).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "25L AS length", "0L AS ids_crc32")
    packed = packing.pack_pieces(pieces, capacity=1000, fan_in=2).collect()
    assert len(packed) == 64 and len({r["sequence_id"] for r in packed}) == 2


def test_other_evidence_decides_where_the_text_cannot(spark):
    kinds = {"xx": "abcde", "yy": "vwxyz"}
    docs = [(i, " ".join(words(80, i, kinds[k])), k) for i, k in enumerate(["xx", "yy"] * 30)]
    model = languages.fit_text_model(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    page = lambda i, k, text: (i, f"http://www.{k}.example/{i}", f'<html lang="{k}"><script>abc</script><p>{text}</p>')
    pages = [page(i, k, t) for i, t, k in docs] + [page(100, "xx", ""), page(101, "yy", "12 34"), (102, None, None)]
    found = rows(languages.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model), "page_id")
    assert all(found[i]["lang"] == k for i, _, k in docs)
    assert (found[100]["lang"], found[101]["lang"]) == ("xx", "yy") and 102 in found


def test_components_equal_a_search(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 200), rng.randint(0, 200)) for _ in range(110)] + [(1000 + i, 1001 + i) for i in range(40)]
    want = {x: x for a, b in links if a != b for x in (a, b)}
    for _ in range(len(want)):
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    assert {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} == want
