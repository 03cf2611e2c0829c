"""Near-duplicate documents and repeated lines against brute force."""

from __future__ import annotations

import random

import xxhash

from fundlake.llm.line_dedup import drop_repeated_lines
from fundlake.llm.simhash import fingerprint, fingerprint_links, keep_first, near_duplicates

SCHEMA = "doc_id long, text string, component_id string, n_lines int"


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ")
    words = [word for word in words if word]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_odd_texts():
    texts = ["", " \n\t", "One", "one two THREE four", "ÄÖ ä b c d e f", "a b c d " * 300, "x\x0by\x0cz\rw v"]
    for text in texts:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(30):
        text = rng.choices(words, k=200)
        for copy in range(rng.choice([1, 1, 2, 12])):
            changed = list(text)
            for _ in range(copy % 4):
                changed[rng.randrange(200)] = rng.choice(words)
            rows.append((len(rows), " ".join(changed), "x", 1))
    rows += [(900, None, None, None), (901, "", None, None), (902, "  ", None, None), (5, rows[5][1], "x", 1)]
    marks = [(row[0], plain_fingerprint(row[1])) for row in rows]
    component = dict(marks) and {doc: doc for doc, _ in marks}
    changed = True
    while changed:
        changed = False
        for a, mark_a in marks:
            for b, mark_b in marks:
                if (mark_a ^ mark_b).bit_count() <= 4 and component[b] < component[a]:
                    component[a], changed = component[b], True
    docs = spark.createDataFrame(rows, SCHEMA)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {(row.doc_id, row.component_id) for row in found} == set(component.items())
    assert {row.fingerprint % 2**64 for row in found} == {mark for _, mark in marks}
    kept = keep_first(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == set(component.values())


def plain_kept(rows: list[tuple]) -> dict[int, str]:
    held: dict[str, int] = {}
    out = {}
    for doc, text in sorted((row[0], row[1] or "") for row in rows):
        lines = []
        for line in text.split("\n"):
            key = "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
            if len(key) < 10 or held.setdefault(key, doc) == doc:
                lines.append(line)
        out[doc] = "\n".join(lines)
    return out


def test_lines_match_brute_force(spark):
    rng = random.Random(4)
    lines = ["short", "", "  ", "A line that is Long enough", "a LINE that is long enough \t", "Ünïcode Öffnung", "ünïcode öffnung"]
    lines += [f"passage number {i} of the set" for i in range(40)]
    rows = [(doc, "\n".join(rng.choices(lines, k=rng.randrange(1, 30))), "x", 1) for doc in range(80)]
    rows += [(200, None, None, None), (201, "", None, None), (202, "passage number 1 of the set\n" * 500, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = drop_repeated_lines(docs, batches=5, buckets=4).collect()
    expected = plain_kept(rows)
    assert {row.doc_id: row.text or "" for row in found} == expected
    for row in found:
        before = next(text for doc, text, *_ in rows if doc == row.doc_id) or ""
        assert row.n_lines == before.count("\n") + 1
        assert row.component_id == (None if row.doc_id >= 200 else "x")


def test_rows_without_id_and_empty_tables(spark):
    same = "the very same line of text"
    rows = [(None, same, None, None), (1, same, None, None), (1, same, None, None), (2, same, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((row.doc_id or 0, row.text) for row in drop_repeated_lines(docs).collect())
    assert found == [(0, same), (1, same), (1, same), (2, "")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    assert near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_keys_never_pass_through_the_driver(spark, tmp_path):
    spark.range(300).selectExpr("xxhash64(id) AS fingerprint").write.parquet(str(tmp_path / "distinct"))
    links = fingerprint_links(spark.read.parquet(str(tmp_path / "distinct")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
