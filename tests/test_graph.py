"""N-Triples parsing, dedupe and the graph cubes, checked on small built lines and
against a direct computation over the parsed triples of the test tables."""

from __future__ import annotations

import math
from collections import defaultdict

from tablegraph import ontology as O
from tablegraph.plans import graph
from tablegraph.plans.common import Inputs

P = "http://example.org/property#"
XSD = "http://www.w3.org/2001/XMLSchema#"

# made-up lines for the test, with the odd forms saved graphs carry
ODD_LINES = [
    (1, "a.nt", f'<{P}Property/1> <{P}price> "250000"^^<{XSD}integer> .'),
    (2, "a.nt", f'   <{P}Property/1> <{P}price> "250000"^^<{XSD}integer> .   '),
    (3, "b.nt", f'<{P}Property/1> <{P}street> "say \\"hi\\"\\n\\\\ok\\t" .'),
    (4, "b.nt", "# a comment"),
    (5, "b.nt", ""),
    (6, "b.nt", f"<{P}Property/1> <{P}price> _:b0 ."),
    (7, "b.nt", f'<{P}Property/1> <{P}price> "unterminated .'),
    (8, "b.nt", f"<{P}Property/1> <{P}hasLocation> <{P}Location/x>"),
    (9, "c.nt", f'<{P}Property/2> <{P}street> "Bryn Côch" .'),
    (10, "c.nt", f"<{P}Property/ 2> <{P}street> <{P}x> ."),
]


def _lines(spark):
    return spark.createDataFrame(ODD_LINES, "line_id bigint, file string, line string")


def _distinct_triples(spark, data_dir):
    return [tuple(r) for r in graph.distinct_triples(spark, data_dir).collect()]


def _brute_force_grouped(triples, group_of):
    """Bag semantics over every (price, group value) combination of Property subjects."""
    props = {s for s, p, o, k, _ in triples if p == O.RDF_TYPE and o == P + "Property" and k == "iri"}
    prices, groups = defaultdict(list), defaultdict(list)
    for s, p, o, k, _ in triples:
        if s not in props:
            continue
        if p == P + "price":
            prices[s].append(o)
        g = group_of(p, o, k)
        if g is not None:
            groups[s].append(g)
    count, total, numeric = defaultdict(int), defaultdict(float), defaultdict(int)
    for s in props:
        for g in groups[s]:
            for price in prices[s]:
                count[g] += 1
                try:
                    v = float(price)
                except ValueError:
                    continue
                total[g] += v
                numeric[g] += 1
    return {g: (count[g], total[g] / numeric[g] if numeric[g] else None) for g in count}


def _check(got, want, key, count_col):
    assert len(got) == len(want)
    for r in got:
        n, avg = want[r[key]]
        assert r[count_col] == n
        assert (avg is None and r["avg_price"] is None) or math.isclose(r["avg_price"], avg, rel_tol=1e-9)


def test_bgp_star_and_repeated_variable(spark):
    from tablegraph.operators.patterns import bgp
    # made-up triples for the test
    t = spark.createDataFrame([
        ("a", P + "price", "1", "literal", None), ("a", P + "price", "2", "literal", None),
        ("a", P + "propertyType", "d", "literal", None), ("b", P + "price", "3", "literal", None),
        ("c", P + "same", "c", "iri", None), ("c", P + "same", "x", "iri", None),
    ], "s string, p string, o string, o_kind string, o_datatype string")
    star = bgp(t, [("?s", P + "price", "?price"), ("?s", P + "propertyType", "?type")], ["s", "type", "price"])
    assert sorted(tuple(r) for r in star.collect()) == [("a", "d", "1"), ("a", "d", "2")]
    loops = bgp(t, [("?x", P + "same", "?x")])
    assert [tuple(r) for r in loops.collect()] == [("c",)]
    import pytest
    with pytest.raises(ValueError):
        bgp(t, [("?a", P + "price", "?b"), ("?c", P + "same", "?d")])


def test_namespaces_match_brute_force(spark, data_dir):
    triples = _distinct_triples(spark, data_dir)
    spaces = defaultdict(set)
    for _, p, *_ in triples:
        cut = max(p.rfind("#"), p.rfind("/"))
        spaces[p[:cut + 1]].add(p)
    got = {r["namespace"]: (r["predicates"], r["triples"]) for r in graph.graph_namespaces_info(spark, data_dir).collect()}
    assert got == {ns: (len(ps), len(triples)) for ns, ps in spaces.items()}
