"""Filter interactions against one pass over the documents for each order."""

import re
from itertools import permutations

import numpy as np
import pytest

from glowcast.llm import filter_audit

ROWS = [  # doc_id, text, source, quality, toxic
    (4, "a", "x", 1, 0),
    (2, "a", "x", None, None),
    (3, None, None, 1, 1),
    (1, "", "", 0, 1),
    (None, "a", "x", None, None),
    (9, " ".join(f"w{i}" for i in range(200)), "x", 1, 0),
    (8, "B " * 300, "y", 0, 1),
    (7, "B " * 300, "x", 1, None),
    (6, " ".join(f"É{i}|" for i in range(250)), "y", 0, 0),
    (5, "same same", "y", 1, 0),
    (5, "same same", "y", 1, 0),
]


def fails(rows):
    out = []
    for doc_id, text, _, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)
        found = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": earlier,
        }
        out.append({f for f, failed in found.items() if failed})
    return out


def plain_report(rows):
    report, failed = {}, fails(rows)
    for part in {r[2] or "" for r in rows}:
        mine = [(f, r[3] == 1, r[4] == 1) for f, r in zip(failed, rows, strict=True) if (r[2] or "") == part]
        totals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [m for m in left if f in m[0]], [m for m in left if f not in m[0]]
                totals[f] += len(gone)
                redundant = sum(f in m[0] for m in mine) - len(gone)
                report[part, "".join(order), step] = (len(left), len(gone), redundant, sum(m[0] == {f} for m in mine), sum(m[1] for m in gone), sum(m[2] for m in gone), f)
        for key in [k for k in report if k[0] == part]:
            report[key] = (*report[key][:6], totals[report[key][6]])
    return report


def audit(spark, rows):
    docs = spark.createDataFrame([(*r[:3], "z") for r in rows], "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame([(r[0], r[3], r[4]) for r in rows if r[3] is not None], "doc_id long, quality int, toxic int")
    return filter_audit.interactions(filter_audit.with_labels(filter_audit.judged(docs), labels))


def test_equals_one_pass_for_each_order(spark):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audit(spark, ROWS).collect()}
    assert found == plain_report(ROWS)


def test_no_documents_make_no_rows(spark):
    assert audit(spark, []).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 5, 100, 1001])
def test_bit_counts(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint64).astype(np.uint32)
    assert filter_audit.bit_counts(words).tolist() == [int(((words >> np.uint32(b)) & 1).sum()) for b in range(32)]
