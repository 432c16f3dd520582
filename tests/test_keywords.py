"""Model replies, candidate merging, probe scores and keyword winners."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from glowcast.functions.text import probe_keyword
from glowcast.operators import keywords as kw
from glowcast.sources.tables import read_table

REPLY_SCHEMA = "batch_id long, requested_at timestamp, model_name string, reply string"
WHEN = dt.datetime(2026, 1, 1)


def _replies(spark, rows):
    return spark.createDataFrame([(b, WHEN, "m", r) for b, r in rows], REPLY_SCHEMA)


def test_parse_replies_cases(spark):
    # Made-up model replies, including broken ones, for this test only.
    rows = [
        (1, json.dumps({"products": [
            {"product_id": "P1", "hero_words": ["oat"], "product_type": "balm", "candidates": ["a", "b"]},
            {"product_id": "P2", "candidates": "acme oil"},
        ]})),
        (2, None),
        (3, '{"products": [{"product_id": "P3"'),
        (4, '```json\n{"products": []}\n```'),
        (5, json.dumps({"items": [{"product_id": "P4"}]})),
        (6, json.dumps({"products": [
            {"product_id": "P1", "hero_words": "dew", "candidates": ["c"]},
            {"product_id": "P1", "hero_words": ["late"], "candidates": ["d"]},
        ]})),
    ]
    parsed, quarantine = kw.parse_keyword_replies(_replies(spark, rows))
    got = {r.product_id: r for r in parsed.collect()}
    assert set(got) == {"P1", "P2"}
    assert got["P1"].batch_id == 6 and got["P1"].candidates == ["d"] and got["P1"].hero_words == ["late"]
    assert got["P2"].candidates == ["acme oil"] and got["P2"].hero_words == [] and got["P2"].product_type is None
    assert sorted(r.batch_id for r in quarantine.collect()) == [3, 4, 5]


def _brute_parse(rows):
    best = {}
    for batch_id, reply in rows:
        if reply is None:
            continue
        try:
            doc = json.loads(reply)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("products"), list):
            continue
        for pos, item in enumerate(doc["products"]):
            if not isinstance(item, dict) or item.get("product_id") is None:
                continue

            def as_list(v):
                if v is None:
                    return []
                return [v] if isinstance(v, str) else [str(x) if not isinstance(x, str) else x for x in v]

            value = (batch_id, as_list(item.get("hero_words")), item.get("product_type"), as_list(item.get("candidates")))
            key = (batch_id, pos)
            if item["product_id"] not in best or key > best[item["product_id"]][0]:
                best[item["product_id"]] = (key, value)
    return {pid: v for pid, (_, v) in best.items()}


def test_parse_replies_matches_plain_parser(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        replies = read_table(spark, folder, "keyword_replies")
        expected = _brute_parse([(r.batch_id, r.reply) for r in replies.collect()])
        parsed, _ = kw.parse_keyword_replies(replies)
        got = {r.product_id: (r.batch_id, r.hero_words, r.product_type, r.candidates) for r in parsed.collect()}
        assert got == expected


CAND_SCHEMA = (
    "product_id string, product_name string, brand_name string, review_count_rank long, candidate_rank long, "
    "search_keyword string, source string, hero_words string, product_type string, generated_at timestamp"
)


def _candidates(spark, rows):
    return spark.createDataFrame(
        [(p, "Name", "Brand", 1, r, k, "rule", "", None, g) for p, r, k, g in rows], CAND_SCHEMA
    )


def test_pick_winner_tie_breaks(spark):
    cands = _candidates(spark, [("P1", 1, "k1", WHEN), ("P1", 2, "k2", WHEN), ("P1", 3, "k3", WHEN),
                                ("P2", 1, "q1", WHEN), ("P2", 2, "q2", WHEN)])
    scores = spark.createDataFrame(
        [("P1", 1, "k1", 5.0, 90.0, 9, 10), ("P1", 2, "k2", 5.0, 20.0, 10, 10), ("P1", 3, "k3", 5.0, 20.0, 10, 10),
         ("P2", 1, "q1", 0.0, 0.0, 0, 0), ("P2", 2, "q2", 0.0, 0.0, 0, 0)],
        "product_id string, candidate_rank long, search_keyword string, probe_avg_interest double, "
        "probe_max_interest double, probe_nonzero_weeks long, probe_total_weeks long",
    )
    won = {r.product_id: r for r in kw.pick_keyword_winner(cands, scores).collect()}
    assert won["P1"].candidate_rank == 2 and won["P1"].search_keyword == "k2"
    assert won["P2"].candidate_rank == 1 and won["P2"].probe_avg_interest == 0.0


def test_probe_scores_zero_without_data_and_latest_generation(spark):
    later = WHEN + dt.timedelta(days=1)
    cands = _candidates(spark, [("P1", 1, "old", WHEN), ("P1", 1, "new", later), ("P1", 4, "far", later)])
    probes = spark.createDataFrame(
        [(dt.date(2026, 1, 4), "P1", "new", 10, False), (dt.date(2026, 1, 11), "P1", "new", None, False),
         (dt.date(2026, 1, 18), "P1", "new", 0, False), (dt.date(2026, 1, 4), "P9", "new", 99, False)],
        "date date, product_id string, search_keyword string, search_interest long, is_anchor boolean",
    )
    rows = kw.probe_scores(cands, probes).collect()
    assert [(r.candidate_rank, r.search_keyword, r.probe_avg_interest, r.probe_max_interest,
             r.probe_nonzero_weeks, r.probe_total_weeks) for r in rows] == [(1, "new", 5.0, 10.0, 1, 2)]
    none = kw.probe_scores(_candidates(spark, [("P2", 1, "x", WHEN)]), probes).collect()[0]
    assert (none.probe_avg_interest, none.probe_nonzero_weeks, none.probe_total_weeks) == (0.0, 0, 0)


def test_first_winner_matches_plain_choice(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        cands = read_table(spark, folder, "keyword_candidates")
        rows = cands.collect()
        latest = {}
        for r in rows:
            latest[r.product_id] = max(latest.get(r.product_id, r.generated_at), r.generated_at)
        expected = {}
        for r in rows:
            if r.generated_at == latest[r.product_id]:
                if r.product_id not in expected or r.candidate_rank < expected[r.product_id][0]:
                    expected[r.product_id] = (r.candidate_rank, r.search_keyword, r.source)
        got = {
            r.product_id: (r.candidate_rank, r.search_keyword, r.candidate_source)
            for r in kw.first_keyword_winner(cands).collect()
        }
        assert got == expected
        assert kw.first_keyword_winner(cands).where(F.col("probe_avg_interest").isNotNull()).count() == 0


def test_candidates_for_top_products(spark, small_dir):
    cands = read_table(spark, small_dir, "keyword_candidates")
    rows = cands.collect()
    best = {}
    for r in rows:
        best[r.product_id] = min(best.get(r.product_id, r.review_count_rank), r.review_count_rank)
    top = {p for p, _ in sorted(best.items(), key=lambda x: (x[1], x[0]))[:2]}
    got = kw.candidates_for_top_products(cands, 2).collect()
    assert sorted(map(tuple, got)) == sorted(tuple(r) for r in rows if r.product_id in top)
    assert kw.candidates_for_top_products(cands).count() == len(rows)


def test_merged_candidates_are_ranked_unique_and_at_most_three(spark, small_dir):
    products = read_table(spark, small_dir, "products")
    parsed, _ = kw.parse_keyword_replies(read_table(spark, small_dir, "keyword_replies"))
    merged = kw.merge_candidates(parsed, products)
    per_product = merged.groupBy("product_id").agg(
        F.count("*").alias("n"), F.countDistinct("search_keyword").alias("d"),
        F.max("candidate_rank").alias("top"),
    )
    assert per_product.where("n > 3 OR n != d OR top != n").count() == 0
    assert merged.where("search_keyword = '' OR search_keyword IS NULL").count() == 0


def _probe_keyword_list(products, min_reviews=500):
    rows = [
        (r.reviews or 0, r.product_id, r.probe)
        for r in products.withColumn("probe", probe_keyword("brand_name", "product_name")).collect()
        if r.primary_category == "Skincare" and (r.reviews or 0) >= min_reviews
    ]
    ordered, seen = [], set()
    for _, _, keyword in sorted(rows, key=lambda x: (-x[0], x[1])):
        if keyword and keyword not in seen:
            ordered.append(keyword)
            seen.add(keyword)
    return ordered


def test_product_probe_sample_top_half_and_reproducible_rest(spark, small_dir, odd_dir):
    from glowcast.operators.anchors import product_probe_sample

    for folder in (small_dir, odd_dir):
        products = read_table(spark, folder, "products")
        ordered = _probe_keyword_list(products)
        for n in (3, len(ordered) + 3):
            got = product_probe_sample(products, n=n, seed=42).collect()
            if n == 3:
                again = product_probe_sample(products, n=n, seed=42).collect()
                assert sorted(map(tuple, got)) == sorted(map(tuple, again))
            keywords = [r.search_keyword for r in got]
            assert len(keywords) == len(set(keywords)) == min(n, len(ordered))
            assert set(keywords) <= set(ordered)
            if len(ordered) > n:
                assert {r.search_keyword for r in got if r.is_top} == set(ordered[: n // 2])
                assert {r.search_keyword for r in got if not r.is_top} <= set(ordered[n // 2:])


def test_pick_winner_matches_plain_probe(spark, small_dir, odd_dir):
    from glowcast.plans.keywords import pick_keyword_winner

    for folder in (small_dir, odd_dir):
        cands = read_table(spark, folder, "keyword_candidates").collect()
        probes = read_table(spark, folder, "product_interest").collect()
        latest = {}
        for c in cands:
            latest[c.product_id] = max(latest.get(c.product_id, c.generated_at), c.generated_at)
        series = {}
        for p in probes:
            if p.product_id is not None and p.search_interest is not None:
                series.setdefault((p.product_id, p.search_keyword), []).append(p.search_interest)
        best = {}
        for c in cands:
            if c.generated_at != latest[c.product_id] or c.candidate_rank > 3:
                continue
            values = series.get((c.product_id, c.search_keyword), [])
            avg = sum(values) / len(values) if values else 0.0
            score = (avg, sum(v > 0 for v in values), float(max(values)) if values else 0.0, -c.candidate_rank)
            if c.product_id not in best or score > best[c.product_id][0]:
                best[c.product_id] = (score, c)
        expected = {
            pid: (c.search_keyword, c.candidate_rank, c.source, round(s[0], 9), s[1], s[2])
            for pid, (s, c) in best.items()
        }
        got = {
            r.product_id: (r.search_keyword, r.candidate_rank, r.candidate_source, round(r.probe_avg_interest, 9),
                           r.probe_nonzero_weeks, r.probe_max_interest)
            for r in pick_keyword_winner(spark, folder).collect()
        }
        assert got == expected
