"""Link reciprocity operators against worked examples and brute force."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators import edges as E
from kestrel.operators.components import connected_components
from kestrel.operators.ordering import repeat_rows, with_position

SCHEMA = "src string, dst string"

# The table of one-way definitions: reciprocal, single, repeated, unbalanced, self-link.
NINE = [("a", "b"), ("b", "a"), ("d", "c"), ("e", "f"), ("e", "f"), ("g", "h"), ("g", "h"), ("h", "g"), ("i", "i")]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def frame(spark, edges):
    return spark.createDataFrame(edges, SCHEMA)


def brute(edges):
    c = Counter(edges)
    one_way = Counter({e: n for e, n in c.items() if e[0] != e[1] and (e[1], e[0]) not in c})
    mutual = Counter()
    for (s, d), n in c.items():
        m = c.get((d, s), 0)
        if m:
            mutual[(s, d)] += n * m
    pairs = Counter((min(s, d), max(s, d)) for s, d in edges)
    lone = Counter({p: 1 for p, n in pairs.items() if n == 1})
    surplus = Counter()
    for (s, d), n in c.items():
        if s != d and n > c.get((d, s), 0):
            surplus[(s, d, n - c.get((d, s), 0))] = 1
    return one_way, mutual, lone, surplus


def test_nine_edges(spark):
    df = frame(spark, NINE)
    assert rows(E.one_way_edges(df)) == Counter({("d", "c"): 1, ("e", "f"): 2})
    assert rows(E.subtract_edges(df, E.returned_pairs(df))) == Counter({("d", "c"): 1, ("e", "f"): 2})
    assert rows(E.lone_pairs(df)) == Counter({("c", "d"): 1, ("i", "i"): 1})
    assert rows(E.surplus_edges(df)) == Counter({("e", "f", 2): 1, ("g", "h", 1): 1, ("d", "c", 1): 1})
    assert rows(E.mutual_edges(df)) == Counter({("a", "b"): 1, ("b", "a"): 1, ("i", "i"): 1, ("g", "h"): 2, ("h", "g"): 2})


def test_summary_counts_on_nine_edges(spark):
    r = E.reciprocity_counts(frame(spark, NINE)).first()
    assert (r.n_self, r.n_returned, r.n_one_way, r.n_lone_pairs, r.n_surplus) == (1, 5, 3, 2, 3)
    assert r.n_self + r.n_returned + r.n_one_way == len(NINE)


def test_empty_and_null_endpoints(spark):
    empty = frame(spark, [])
    assert E.one_way_edges(empty).count() == 0
    assert E.reciprocity_counts(empty).first().n_self == 0
    nulls = frame(spark, [("a", None), (None, None), ("x", "y")])
    assert rows(E.lone_pairs(nulls)) == Counter({("x", "y"): 1})


def test_names_holding_the_label_separator(spark):
    # made-up names that contain the ' - ' and ' ' separators
    df = frame(spark, [("a b", "c"), ("a", "b c"), ("x - y", "z")])
    assert rows(E.one_way_edges(df)) == Counter({("a b", "c"): 1, ("a", "b c"): 1, ("x - y", "z"): 1})


def test_names_compare_exactly(spark):
    df = frame(spark, [("Ann", "bo"), ("bo", "ann"), ("x ", "y"), ("y", "x")])
    assert E.one_way_edges(df).count() == 4


names = st.sampled_from(["a", "b", "c", "d", "A", "é", "a b"])
edge_lists = st.lists(st.tuples(names, names), max_size=30)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists)
def test_operators_equal_brute_force(spark, edges):
    df = frame(spark, edges)
    one_way, mutual, lone, surplus = brute(edges)
    assert rows(E.one_way_edges(df)) == one_way
    assert rows(E.subtract_edges(df, E.returned_pairs(df))) == one_way
    assert rows(E.mutual_edges(df)) == mutual
    assert rows(E.lone_pairs(df)) == lone
    assert rows(E.surplus_edges(df)) == surplus
    got = {s: n for s, n in E.one_way_by_source(df).collect()}
    want = Counter()
    for (s, _), n in one_way.items():
        want[s] += n
    assert got == dict(want)


def test_definitions_agree_on_clean_links(spark):
    # no repeats, no self-links: the three meanings select the same pairs
    edges = [("a", "b"), ("b", "a"), ("c", "d"), ("e", "f"), ("f", "g")]
    df = frame(spark, edges)
    one_way = {tuple(sorted(r)) for r in E.one_way_edges(df).collect()}
    lone = {tuple(r) for r in E.lone_pairs(df).collect()}
    surplus = {tuple(sorted(r[:2])) for r in E.surplus_edges(df).collect()}
    assert one_way == lone == surplus


def test_repartitioning_changes_nothing(spark):
    df = frame(spark, NINE * 3)
    assert rows(E.one_way_edges(df.repartition(5))) == rows(E.one_way_edges(df.coalesce(1)))


def test_repeat_rows_splits_large_counts(spark):
    df = spark.createDataFrame([("x", 10_000), ("y", 3), ("z", 0)], "k string, n long")
    got = Counter(r.k for r in repeat_rows(df, "n", chunk=1000).collect())
    assert got == Counter({"x": 10_000, "y": 3})


def test_with_position_numbers_in_order(spark):
    data = [(f"k{i % 37:02d}", i) for i in range(500)]
    df = spark.createDataFrame(data, "k string, v int").repartition(7)
    out = with_position(df, ["k", "v"]).collect()
    assert sorted(r.pos for r in out) == list(range(1, 501))
    ordered = [(r.k, r.v) for r in sorted(out, key=lambda r: r.pos)]
    assert ordered == sorted(data)


def union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_connected_components_on_a_chain_and_a_star(spark):
    chain = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(60)]
    star = [("hub", f"s{i}") for i in range(20)]
    pairs = spark.createDataFrame(chain + star + [("p", "q")], "a string, b string")
    got = {r.vertex: r.component for r in connected_components(pairs).collect()}
    assert got == union_find(chain + star + [("p", "q")])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists)
def test_mutual_groups_equal_union_find(spark, edges):
    c = set(edges)
    mutual = {(min(s, d), max(s, d)) for s, d in c if s != d and (d, s) in c}
    df = frame(spark, edges)
    got = {r.vertex: r.component for r in connected_components(E.mutual_pairs(df)).collect()}
    assert got == union_find(sorted(mutual))


def test_account_reciprocity_on_nine_edges(spark):
    got = {r.account: (r.n_out, r.n_in, r.n_out_returned) for r in E.account_reciprocity(frame(spark, NINE)).collect()}
    assert got == {
        "a": (1, 1, 1), "b": (1, 1, 1), "c": (0, 1, 0), "d": (1, 0, 0), "e": (2, 0, 0), "f": (0, 2, 0),
        "g": (2, 1, 2), "h": (1, 2, 1), "i": (1, 1, 1),
    }


def test_repeat_rows_numbers_copies(spark):
    df = spark.createDataFrame([("x", 5000), ("y", 2)], "k string, n long")
    got = sorted((r.k, r.i) for r in repeat_rows(df, "n", chunk=1000, index_col="i").collect())
    assert got == sorted([("x", i) for i in range(5000)] + [("y", 0), ("y", 1)])


def test_connected_components_of_nothing(spark):
    empty = spark.createDataFrame([], "a string, b string")
    assert connected_components(empty).count() == 0
    loops_only = spark.createDataFrame([("x", "x")], "a string, b string")
    assert connected_components(loops_only).count() == 0
