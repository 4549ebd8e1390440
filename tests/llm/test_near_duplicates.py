import random

import numpy as np
import pytest

from loom.llm.circulant_minhash import near_duplicates, search_links, shingle_set, signature
from loom.llm.rotated_codes import near_vectors
from tests.llm.conftest import prose


def components(ids, linked):
    """Smallest id reachable from each id."""
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_groups(rows, size, percent):
    known = [(i, shingles(t, size)) for i, t in rows if i is not None]
    linked = [(i, j) for i, a in known for j, b in known if a and b and 100 * len(a & b) >= percent * len(a | b)]
    return components([i for i, _ in known], linked)


def edited_copies(seed=1, bases=6, copies=8):
    rng, rows = random.Random(seed), []
    for base in range(bases):
        words = prose(rng, rng.choice([12, 80, 300])).split()
        for _ in range(copies):
            share = rng.choice([0, 0.01, 0.03, 0.08])
            rows.append((len(rows) * 7 % 101, " ".join(prose(rng, 1) if rng.random() < share else w for w in words)))
    return rows


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
@pytest.mark.parametrize("family_shingles", [4_000_000, 500])
def test_groups_match_comparing_all_pairs(make_documents, size, percent, family_shingles):
    rows = edited_copies()
    found = near_duplicates(make_documents(rows), size, percent, family_shingles=family_shingles).collect()
    expected = expected_groups(rows, size, percent)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t, size)) for i, t in rows}


def test_odd_documents(make_documents, odd_rows):
    found = near_duplicates(make_documents(odd_rows), 3, 85).collect()
    assert len(found) == len(odd_rows)
    expected = expected_groups(odd_rows, 3, 85)
    assert all(r.component_id == expected.get(r.doc_id) for r in found)
    assert all(r.kept for r in found if r.doc_id is None)
    assert near_duplicates(make_documents([])).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 2**63, 1200, dtype=np.uint64)
    a, b = signature(pool[:1000], 2000), signature(pool[200:], 2000)
    assert abs((a == b).mean() - 800 / 1200) < 0.05


def test_search_finds_chains_without_comparing_reached_sets():
    sets = [np.arange(i, i + 50, dtype=np.uint64) for i in range(0, 60, 2)]
    links = search_links(np.arange(30), sets, 90)
    assert len(links) == 29 and set(components(range(30), links).values()) == {0}
    assert len(shingle_set(np.zeros(0, np.uint64), 3)) == 0


def test_vectors_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for group in range(12):
        centre = rng.standard_normal(64)
        for _ in range(10):
            rows.append((len(rows), (centre + rng.choice([0, 0.15, 0.3]) * rng.standard_normal(64)).tolist(), group % 3))
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 64, 0), (204, [float("nan")] * 64, 0),
             (205, [None] + [1.0] * 63, 0), (206, [], 0), (None, rows[0][1], 0), (207, [1.0, 2.0], 0), (208, [2.0, 4.0], 0), rows[3]]
    usable = {i: (np.array(v, float), k) for i, v, k in rows if i is not None and k is not None and v and None not in v
              and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93
    linked = [(i, j) for i, (a, k) in usable.items() for j, (b, m) in usable.items() if i != j and k == m and cosine(a, b)]
    expected = components({r[0] for r in rows if r[0] is not None}, linked)
    schema = "vec_id long, embedding array<float>, label int"
    found = near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == len(rows)
    right = [r for r in found if r.component_id == expected.get(r.vec_id) and r.n_links == sum(i == r.vec_id for i, _ in linked)]
    assert len(right) >= 0.98 * len(rows) and len(linked) > 200
    assert near_vectors(spark.createDataFrame([], schema)).count() == 0


def test_labels_of_any_type(spark):
    rows = [(1, [1.0, 0.0, 2.0], "a"), (2, [1.0, 0.01, 2.0], "a"), (3, [1.0, 0.0, 2.0], "b"), (4, [1.0, 0.0, 2.0], None)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4)}
