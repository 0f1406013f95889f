"""URL rules, source mix, packing and toxicity, and the pipeline that joins the stages."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
from odd_texts import no_documents, odd_documents, odd_rows
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.mixture import LENGTH_POWER, WORD, _uniform, mix_sources
from basketry.llm.packing import pack_documents
from basketry.llm.toxicity import fit_toxicity, score_toxicity
from basketry.llm.url_rules import RULES, GlobAutomaton, Rule, judge_urls
from basketry.sources.tables import read_table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_automaton_matches_like_a_regular_expression():
    rng = random.Random(3)
    patterns = ["".join(rng.choice("ab*?") for _ in range(rng.randrange(9))) for _ in range(60)]
    texts = ["".join(rng.choice("abc\U0001F600") for _ in range(rng.randrange(12))) for _ in range(300)]
    found = GlobAutomaton(patterns).match(texts)
    for i, text in enumerate(texts):
        for j, pattern in enumerate(patterns):
            plain = re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".")
            assert found[i, j] == bool(re.fullmatch(plain, text, re.S)), (text, pattern)


def test_url_rules(spark):
    urls = [None, "", "no url", "http://", "HTTP://A.Example.ORG/es/x?y", "https://example.org", "https://example.org/en/12#a",
            "https://example.org/en/2", "http://badexample.org/es/", "x://b.com/fr/://c.org/", "http://com/de/", "http://a.com/DE/",
            "http://org?x=/es/", "http://é.org/é/", "http://a.net/" + "z" * 5000]
    rows = [(i, url, "extra") for i, url in enumerate([*urls, urls[4]])]
    result = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert len(result) == len(rows)
    for row in result:
        after = (rows[row["page_id"]][1] or "").partition("://")[2]
        site = re.match(r"[^?#]*", after).group()
        host, slash, path = site.partition("/")
        host, path = re.sub("[A-Z]", lambda m: m.group().lower(), host), slash + path
        fits = [r for r in RULES if ("." + host).endswith("." + r.site.partition("/")[0]) and path.startswith("/" + r.site.partition("/")[2])]
        best = max(fits, key=lambda r: len(r.site), default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, best and best.site)
        assert row["verdict"] == (best.verdict if best else "allow")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_url_rules_keep_to_the_host(spark):
    def judged(urls, **kwargs):
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").coalesce(1)
        return [(r["rule"], r["verdict"]) for r in judge_urls(pages, **kwargs).orderBy("page_id").collect()]

    urls = ["http://a.net/x.com/de/1", "http://web.archive.org/web/2020/http://www.example.org/es/a", "http://a.com/de/x.org/"]
    assert judged(urls) == [(None, "allow"), ("org/", "allow"), ("com/de/", "block")]
    # A rule without a path fits its host up to the end.
    urls = ["http://b.org", "http://a.b.org/x", "http://b.organic.net/", "http://a.net/b.org"]
    assert judged(urls, rules=[Rule("b.org", "block")]) == [("b.org", "block")] * 2 + [(None, "allow")] * 2


def test_mix_comes_near_its_targets(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents")
    rows = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    # Share out by weight again and again until no source is above its limit.
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(size))}
    total, full = 1.5 * sum(size.values()), set()
    while True:
        level = (total - sum(2 * size[s] for s in full)) / sum(weight[s] for s in size if s not in full)
        above = {s for s in size if s not in full and level * weight[s] > 2 * size[s]}
        if not above:
            break
        full |= above
    for s in size:
        assert target[s] == pytest.approx(2 * size[s] if s in full else level * weight[s])
        assert taken[s] == pytest.approx(target[s], rel=0.02)
    assert sorted(map(tuple, mix_sources(docs).collect())) == sorted(tuple(r[c] for c in ("doc_id", "size", "source_size", "target", "taken", "copies")) for r in rows)


def test_mix_takes_a_long_document_that_brings_a_source_nearer(spark):
    # 800 of 2,000 words are wanted: one of the two documents, which share an id, is nearer than none.
    docs = spark.createDataFrame([(7, "w " * 1000, "a")] * 2, "doc_id long, text string, source string")
    assert sorted(r["taken"] for r in mix_sources(docs, share=0.4).collect()) == [0, 1000]
    # At 400 words none is nearer.
    assert [r["taken"] for r in mix_sources(docs, share=0.2).collect()] == [0, 0]


def plain_mix(docs, share, max_repeats, power):
    """Words taken of one source by the same draws, one document after the other."""
    size, target = [d["size"] for d in docs], share * sum(d["size"] for d in docs)
    liking = [2 ** (power * (max(s, 1).bit_length() - 1)) for s in size]
    low, high = 0.0, float(max_repeats)
    for _ in range(200):  # the level at which the words wanted are the target
        level = (low + high) / 2
        low, high = (level, high) if sum(s * min(max_repeats, level * x) for s, x in zip(size, liking)) < target else (low, level)
    wanted = [min(max_repeats, round(level * x, 9)) for x in liking]
    copies = [int(w) for w in wanted]
    room = target - sum(c * s for c, s in zip(copies, size))
    drawn = [i for i, w in enumerate(wanted) if w > copies[i] and size[i]]
    odds = lambda p: p / (1 - p)
    drawn.sort(key=lambda i: odds(docs[i]["u"]) / odds(wanted[i] - copies[i]))
    left = []
    for i in drawn:
        if size[i] <= room:
            copies[i], room = copies[i] + 1, room - size[i]
        else:
            left.append(i)
    nearer = next((i for i in left if size[i] < 2 * room), None)
    if nearer is not None:
        copies[nearer] += 1
    return {d["doc_id"]: c for d, c in zip(docs, copies)}


@pytest.mark.parametrize("share", [0.3, 0.9, 1.4, 2.0])
def test_mix_takes_what_a_plain_search_takes(spark, share):
    rng = random.Random(5)
    rows = [(i, "w " * int(2 ** rng.uniform(0, 11)), "a") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size")
    known = docs.select("doc_id", words, _uniform(F.col("doc_id"), F.col("text"), F.lit(17)).alias("u")).collect()
    result = {r["doc_id"]: r["copies"] for r in mix_sources(docs, share=share).collect()}
    assert result == plain_mix(known, share, 2, LENGTH_POWER)


def test_mix_is_the_same_for_any_split_of_rows_with_equal_ids(spark):
    rows = [(i % 7 or None, f"{i} " * (1 + i % 90), "ab"[i % 3 == 0]) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, second = (sorted(map(str, mix_sources(docs.repartition(n)).collect())) for n in (1, 7))
    assert first == second


def test_mix_of_odd_rows(spark):
    result = mix_sources(odd_documents(spark))
    assert result.count() == len(odd_rows())
    assert result.where("taken > 2 * size OR size IS NULL OR target IS NULL").isEmpty()
    assert mix_sources(no_documents(spark)).count() == 0


def check_packing(df, rows, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    whole = defaultdict(list)
    for id, text in rows:
        whole[id].append(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4"))
    pieces, sequences = defaultdict(int), defaultdict(list)
    for r in df.collect():
        fits = [ids for ids in whole[r["doc_id"]] if len(ids) == r["doc_tokens"]
                and zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]]
        assert fits
        pieces[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces == {id: sum(map(len, found)) for id, found in whole.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return sum(pieces.values()) / (capacity * max(len(sequences), 1))


def test_packing(spark, data_dir):
    check_packing(pack_documents(odd_documents(spark), TOKENIZER, capacity=256), [(r[0], r[1]) for r in odd_rows()], 256)
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents")
    filled = check_packing(pack_documents(docs, TOKENIZER), [tuple(r) for r in docs.select("doc_id", "text").collect()], 4096)
    assert filled > 0.98
    assert pack_documents(no_documents(spark), TOKENIZER).count() == 0


def test_toxicity_learns_insults_with_gaps(spark):
    """Made-up sentences; the two insults are invented words."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(25)]
        if i % 4 == 0:
            text.insert(rng.randrange(25), rng.choice(["vompaduk", "grizbok"]))
        rows.append((i, " ".join(text) + ".", int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.where("doc_id < 450").select("doc_id", "text"), table.where("doc_id < 450").select("doc_id", "toxic"))
    scored = score_toxicity(table.where("doc_id >= 450"), model).join(table, "doc_id")
    assert scored.where("predicted <> toxic").count() <= 2
    clean = " ".join(words[:20])
    odd = [(0, None), (1, ""), (2, clean), (3, clean + " vompa-duk"), (4, "v o m p a d u k"), (5, clean + " grizxbok!"), (None, "GRIZBOK")]
    result = {r["doc_id"]: r["predicted"] for r in score_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert result == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 1, None: 1}
    nothing = fit_toxicity(table.limit(0).select("doc_id", "text"), table.limit(0).select("doc_id", "toxic"))
    assert nothing.scores(["vompaduk"])[0] < 0.5


def test_pipeline_stages_on_odd_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    for docs in (odd_documents(spark).select(columns), no_documents(spark).select(columns)):
        rows = docs.count()
        for name, stage in corpus_pipeline.STAGES[1:]:
            result = stage(spark, docs, folder)
            if name != "packing":
                assert result.columns == columns, name
            assert (result.count() > 0) == (rows > 0), name


def test_pipeline(spark, data_dir):
    result = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert result.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096


def test_pipeline_keeps_the_same_rows_when_the_number_of_tasks_changes(spark, data_dir, scratch, monkeypatch):
    read_table(spark, os.path.join(data_dir, "sf0.001"), "documents").repartition(6).write.parquet(f"{scratch}/docs")
    docs, keep, setting = spark.read.parquet(f"{scratch}/docs"), corpus_pipeline._keep, "spark.sql.files.maxPartitionBytes"
    stages = [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies]
    ids = lambda stage: sorted(r[0] for r in stage(spark, docs, "").select("doc_id").collect())
    wanted = [ids(stage) for stage in stages]
    before = spark.conf.get(setting)

    def keep_in_other_tasks(rows, decisions):
        decisions = corpus_pipeline.materialize(decisions, "decisions")
        spark.conf.set(setting, "20000")
        return keep(rows, decisions)

    monkeypatch.setattr(corpus_pipeline, "_keep", keep_in_other_tasks)
    try:
        for stage, want in zip(stages, wanted):
            spark.conf.set(setting, before)
            assert ids(stage) == want
    finally:
        spark.conf.set(setting, before)
