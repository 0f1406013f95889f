"""Text operators against plain versions, on small odd rows and on a small table."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash
from odd_texts import SCHEMA, no_documents, odd_documents, odd_rows
from pyspark.sql import functions as F

from basketry.llm.content_sort import exact_duplicates
from basketry.llm.personal_data import find_personal_data
from basketry.llm.repeated_passages import drop_repeated_passages
from basketry.llm.repetition import repetition_rules
from basketry.llm.sharding import _assign, _code, _place, assign_shards, list_shards, read_shards, write_shards
from basketry.llm.simhash import near_duplicates
from basketry.llm.subsequence_kernel import DECAY, _codes, _norms
from basketry.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = (1, 0)


def order(id):
    """Ids in ascending order, null last."""
    return LAST if id is None else (0, id)


@pytest.fixture(params=["odd", "table"])
def documents(request, spark, data_dir):
    """The input and its (id, text) rows."""
    if request.param == "odd":
        return odd_documents(spark), [(r[0], r[1]) for r in odd_rows()]
    table = read_table(spark, os.path.join(data_dir, "sf0.001"), "documents")
    return table, [tuple(r) for r in table.select("doc_id", "text").collect()]


def got(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def plain_repetition(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = Counter(x for x in (text or "").split("\n") if WORD.search(x))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            sum(lines.values()) - len(lines), len(repeated), failed)


def test_repetition(documents):
    df, rows = documents
    result = repetition_rules(df)
    want = Counter((id, *plain_repetition(text)) for id, text in rows)
    assert got(result, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert result.where("kept AND base_failed").isEmpty()


def test_exact_duplicates(documents):
    df, rows = documents
    groups = defaultdict(list)
    for id, text in rows:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), order(id), id))
    want = Counter()
    for content, members in groups.items():
        members.sort(key=lambda x: x[:2])
        for i, (_, _, id) in enumerate(members):
            want[id, members[0][2], len(members), i == 0, hashlib.sha256(content.encode()).hexdigest()] += 1
    assert got(exact_duplicates(df), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want


def test_a_group_of_copies_may_span_partitions(spark):
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        assert result.where("kept").count() == 1001
        assert got(result.where("group_size > 1"), "keep_id", "group_size") == {(1, 2000): 2000}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def plain_passages(rows, k=50):
    texts = [(id, WORD.findall(text or "")) for id, text in rows]
    first = {}
    for id, words in texts:
        for i in range(len(words) - k + 1):
            key = tuple(words[i : i + k])
            first[key] = min(first.get(key, LAST), order(id))
    for id, words in texts:
        gone = set()
        for i in range(len(words) - k + 1):
            if first[tuple(words[i : i + k])] < order(id):
                gone.update(range(i, i + k))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        yield id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def test_repeated_passages(documents):
    df, rows = documents
    want = Counter(plain_passages(rows))
    assert any(n for _, _, n, _ in want)
    assert got(drop_repeated_passages(df), "doc_id", "n_words", "n_removed", "kept_sha256") == want


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = WORD.findall(lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, max_bits=3):
    """The component of every distinct code, by comparing all of them."""
    root = {c: c for c in codes}
    def find(c):
        while root[c] != c:
            c = root[c]
        return c
    codes = list(root)
    for i, a in enumerate(codes):
        for b in codes[:i]:
            if (a ^ b).bit_count() <= max_bits:
                root[find(a)] = find(b)
    return {c: find(c) for c in codes}


def test_near_duplicates(documents):
    df, rows = documents
    codes = [plain_fingerprint(text) for _, text in rows]
    component = plain_components(codes)
    first = {}
    for (id, _), code in zip(rows, codes):
        first[component[code]] = min(first.get(component[code], LAST), order(id))
    name = lambda code: None if first[component[code]] == LAST else first[component[code]][1]
    want = Counter((id, f"{code:016x}", name(code)) for (id, _), code in zip(rows, codes))
    assert got(near_duplicates(df), "doc_id", "fingerprint", "component_id") == want


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def fits(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(x) <= 255 for x in value.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in BASE.items()
            for m in re.finditer(pattern, text or "") if fits(kind, m.group())]


# Made-up addresses and numbers in awkward surroundings, none of them real.
PERSONAL = [
    None, "", "a@b.c@d.e x..y@z-1.q.r. @no.no me@localhost", "\U0001F600é bo@mail.example.com, é@x.yz",
    "1.2.3.4.5.6.7.8 256.1.1.1 010.001.000.255 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111",
    "+1 (255) 555-8013 +12 3 +49.30.1234567- +1234567890123456", "7" * 20000, "1 " * 9000, "a" * 30000 + "@", "+1" + " " * 9000,
    "IBAN GB82 WEST 1234 5698 7654 32 call (255) 555-8013", "12.34.56.78 mail a.b%c@d.com.",
]


def test_personal_data(spark, documents):
    df, rows = documents
    rows = [*rows, *[(1000 + i, text) for i, text in enumerate(PERSONAL)]]
    df = df.select("doc_id", "text").unionByName(spark.createDataFrame(rows[-len(PERSONAL):], "doc_id long, text string"))
    want = Counter()
    for id, text in rows:
        spans = plain_spans(text)
        count = Counter(x.split(":")[0] for x in spans)
        want[id, *(count[k] for k in BASE), hashlib.sha256(",".join(spans).encode()).hexdigest()] += 1
    result = find_personal_data(df)
    assert got(result, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want
    added = result.where("doc_id = 1011").first()["spans"]
    assert "iban:5:32" in added and "local_phone:38:52" in added


def test_personal_data_in_texts_with_very_many_matches(spark):
    # Made-up addresses; the time must not grow with the square of their number.
    kinds = ["a{}@b.example ", "10.0.{}.1 ", "+1 255 555 {:04} call ", "BE68 5390 0754 7034 x{} "]
    texts = ["".join(kind.format(i % 250) for i in range(20_000)) for kind in kinds]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    begin = time.monotonic()
    rows = find_personal_data(docs).orderBy("doc_id").collect()
    assert time.monotonic() - begin < 60
    for row, text in zip(rows, texts):
        assert row["base_sha256"] == hashlib.sha256(",".join(plain_spans(text)).encode()).hexdigest()
    assert sum(x["kind"] == "iban" for x in rows[3]["findings"]) == 20_000


def test_context_words_raise_the_score(spark):
    # Made-up numbers: only those with a whole word for a telephone within 40 characters are reported.
    lines = ["call (255) 555-8013", "(255) 555-8013 is my mobile", "(255) 555-8013", "call" + " " * 40 + "(255) 555-8013",
             "call" + " " * 35 + "(255) 555-8013"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).orderBy("doc_id")
    assert [bool(r["spans"]) for r in found.collect()] == [True, True, False, False, True]


def test_account_numbers_before_other_capitals_and_digits(spark):
    # Example numbers with valid checksums in made-up payment lines.
    belgian, second, german = "BE68 5390 0754 7034", "BE71 0961 2345 6769", "DE89 3704 0044 0532 013000"
    norwegian, maltese = "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"
    lines = {
        f"{belgian} BIC: KREDBEBB": [belgian], f"{belgian}.": [belgian], f"pay {belgian} EUR 250 TODAY": [belgian],
        f"{belgian} {second} 12": [belgian, second], f"KD12 {belgian} BIC": [belgian], f"{german} BIC X": [german],
        f"{norwegian} KONTO": [norwegian], f"\U0001F600 {maltese} {belgian.replace(' ', '')} A1": [maltese, belgian.replace(" ", "")],
        "BE68 5390 0754 7035 BIC": [], "BE68 5390": [], f"{belgian}X": [],
    }
    result = find_personal_data(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    found = {r["doc_id"]: [(x["start"], x["end"]) for x in r["findings"] if x["kind"] == "iban"] for r in result.collect()}
    for i, (line, numbers) in enumerate(lines.items()):
        assert found[i] == [(line.index(x), line.index(x) + len(x)) for x in numbers], line


def test_shards_fit_their_limit(documents):
    df, rows = documents
    result = assign_shards(df, limit=20_000)
    sums = defaultdict(list)
    for id, n_bytes, shard, total, count in result.select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs").collect():
        sums[shard, total, count].append(n_bytes)
    assert Counter(r[0] for r in result.select("doc_id").collect()) == Counter(id for id, _ in rows)
    names = [shard for shard, _, _ in sums]
    for (shard, total, count), sizes in sums.items():
        assert (sum(sizes), len(sizes)) == (total, count) and (total <= 20_000 or count == 1)
        assert not any(other != shard and other.startswith(shard) for other in names)
        # A shard's parent was too large, or the shard is everything.
        assert not shard or sum(sum(x) for (s, _, _), x in sums.items() if s.startswith(shard[:-1])) > 20_000


def test_rows_find_their_shard_among_thousands(spark):
    coded = spark.range(20_000).select("id", F.lit(10).cast("long").alias("n_bytes"), _code(F.col("id")).alias("code"))
    shards = _assign(coded, 30).select("shard").distinct()
    placed = _place(coded, shards).select(F.lpad(F.bin("code"), 60, "0"), "shard").collect()
    held = Counter(shard for _, shard in placed)
    assert len(placed) == 20_000 and all(code.startswith(shard) for code, shard in placed)
    assert len(held) == shards.count() > 4096 and max(held.values()) <= 3


@pytest.mark.parametrize("limit", [20_000, 1 << 30])
def test_written_shards_hold_every_row_once(spark, scratch, limit):
    rows = [*odd_rows(), *[(id, f"{i % 40} " * 200, None, "a", i, None, None) for i in range(400) for id in (None, 7, i)]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    write_shards(docs, f"{scratch}/shards", limit=limit)
    written = read_shards(spark, f"{scratch}/shards", docs.schema)
    assert got(written, *docs.columns) == Counter(rows)
    held = defaultdict(list)
    for text, shard in written.select("text", "shard").collect():
        held[shard].append(len((text or "").encode()))
    assert all(sum(sizes) <= limit or len(sizes) == 1 for sizes in held.values())
    assert set(held) == {""} if limit > 20_000 else len(held) > 20
    listed = list_shards(written).select("shard", "shard_bytes", "shard_docs").distinct().collect()
    assert sorted(map(tuple, listed)) == sorted((shard, sum(sizes), len(sizes)) for shard, sizes in held.items())


def test_no_documents(spark, scratch):
    write_shards(no_documents(spark), f"{scratch}/shards")
    assert list_shards(read_shards(spark, f"{scratch}/shards", no_documents(spark).schema)).count() == 0
    empty = no_documents(spark)
    for operator in (repetition_rules, exact_duplicates, drop_repeated_passages, near_duplicates, find_personal_data, assign_shards):
        assert operator(empty).count() == 0


def test_kernel_norms_match_a_count_of_all_triples():
    for word in ("abc", "banana", "aaaaaaa", "mississippi"):
        codes = _codes([word], len(word))
        features: dict = {}
        for a, b, c in combinations(range(len(word) + 2), 3):
            key = tuple(codes[0, [a, b, c]])
            features[key] = features.get(key, 0) + DECAY ** (c - a - 2)
        assert abs(_norms(codes)[0] - sum(x * x for x in features.values()) ** 0.5) < 1e-5


def test_regular_strings_do_not_collide(spark):
    """Thue-Morse words and their mirror images share polynomial hashes modulo powers of two."""
    first = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    second = first.translate({97: 98, 98: 97})
    shared = " ".join(f"w{i}" for i in range(49))
    texts = [f"{first}\n{second}\n" + " ".join(f"v{i}" for i in range(20)), f"{shared} {first}", f"{shared} {second}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert repetition_rules(docs).agg(F.max("n_dup_lines"), F.max("n_repeat_words")).first() == (0, 0)
    assert drop_repeated_passages(docs).agg(F.max("n_removed")).first()[0] == 0
