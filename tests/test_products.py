"""Similar and recommended products against searches of all products."""

import numpy as np
import pytest

from eventide.operators import behavior, recommend, similar

COUNTS = behavior.PORTRAIT_COLUMNS


@pytest.mark.parametrize("n, division", [(3000, 50), (3000, 1000), (4, 1000), (1, 1000)])
def test_similar_products_are_within_a_percent(spark, tmp_path, n, division):
    rng = np.random.default_rng(n)
    counts = rng.poisson(rng.gamma(0.7, 12, (n, 8)) * rng.choice([0.05, 1, 8], (n, 1)))
    counts[: n // 10] = [[1, 0, 1, 0, 0, 0, 0, 0]]  # many equal ones
    counts[:, 7] = 0
    norm = (counts ** 2).sum(1)
    rows = [(i, *map(int, c), int(s)) for i, (c, s) in enumerate(zip(counts, norm))]
    profiles = spark.createDataFrame(rows, f"product_id long, {', '.join(c + ' long' for c in COUNTS)}, norm long")
    got = {}
    for r in similar.similar_products(profiles, str(tmp_path), division=division).collect():
        got.setdefault(r["product_id"], {})[r["rank_no"]] = (r["similar_id"], r["similarity"])
    live = np.flatnonzero(norm)
    assert set(got) == (set(live.tolist()) if len(live) > 1 else set())
    alike = (counts @ counts.T) / np.sqrt(np.maximum(np.outer(norm, norm), 1))
    for p, found in got.items():
        exact = np.sort(np.delete(alike[p, live], np.searchsorted(live, p)))[::-1][:5]
        ids = [found[r][0] for r in range(len(exact))]
        assert len(found) == len(exact) == len(set(ids)) and p not in ids
        ours = np.array([found[r][1] for r in range(len(exact))])
        assert np.allclose(ours, alike[p, ids], atol=1e-9) and (np.diff(ours) <= 1e-12).all()
        assert (ours >= 0.99 * exact - 1e-9).all()


def test_recommendations_with_kinds_scored_in_parts(spark, tmp_path):
    rng = np.random.default_rng(8)
    products = [(i, *(None if rng.random() < 0.2 else f"{d}{rng.integers(3)}" for d in "abc")) for i in range(60)]
    pairs = [(u, int(p), int(rng.integers(1, 4))) for u in range(40)
             for p in rng.choice(70, rng.integers(1, 50), replace=False)]  # some are not in the lookup
    table = spark.createDataFrame(products, "product_id long, country string, color string, style string")
    seen = spark.createDataFrame(pairs, "user_id long, product_id long, times long")
    uses, likes = {}, {}
    for u, p, t in pairs:
        uses[p] = uses.get(p, 0) + t
        for d, value in enumerate(products[p][1:] if p < 60 else ()):
            if value:
                likes[u, d, value] = likes.get((u, d, value), 0) + t
    expected = set()
    for u in range(40):
        known = {p for v, p, _ in pairs if v == u}
        fits = [(-sum(likes.get((u, d, v), 0) for d, v in enumerate(values)), -uses.get(p, 0), p)
                for p, *values in products if p not in known]
        expected |= {(u, p, -m, r) for r, (m, _, p) in enumerate(sorted(f for f in fits if f[0])[:5])}
    portrait = behavior.portrait_of_pairs(seen, table)
    for at_once in (recommend.KINDS, 7):
        picks = recommend.recommend_products(seen, portrait, table, str(tmp_path / str(at_once)), kinds_at_once=at_once)
        assert set(map(tuple, picks.collect())) == expected
    assert recommend.recommend_products(seen, portrait, table.limit(0), str(tmp_path / "none")).count() == 0
