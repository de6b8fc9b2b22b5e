"""Ways over links, misspelt names, the sales cube and the matching of addresses."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from tablegraph.functions.nulls import NA_TOKENS
from tablegraph.operators import linkage, patterns
from tablegraph.operators.reach import reachable
from tablegraph.operators.spelling import closest_entries
from tablegraph.plans import areas, sales, sales_cube

from .conftest import rows_of
from .test_history_and_checks import sale_rows


def direct_search(links):
    """Steps from each node to each node it reaches, by a search from every node."""
    onward = defaultdict(set)
    for a, b in links:
        onward[a].add(b)
    found = {}
    for start in onward:
        steps, now = 0, {start}
        while now:
            steps += 1
            now = {b for a in now for b in onward.get(a, ()) if (start, b) not in found}
            found |= {(start, b): steps for b in now}
    return sorted((a, b, n) for (a, b), n in found.items())


LINKS = {
    "chain": [(i, i + 1) for i in range(9)],
    "tree": [(i, i // 2) for i in range(2, 30)],
    "circle": [(i, (i + 1) % 6) for i in range(6)] + [(0, 0), (3, 7)],
    "random": [(a, b) for a, b in itertools.product(range(25), repeat=2) if random.Random(a * 25 + b).random() < 0.06],
}


@pytest.mark.parametrize("name", LINKS)
def test_ways_equal_a_direct_search(spark, name):
    table = spark.createDataFrame([*LINKS[name], LINKS[name][0], (None, 1), (2, None)], "a int, b int")
    want = direct_search(LINKS[name])
    assert sorted(map(tuple, reachable(table).collect())) == want
    starts = spark.createDataFrame([(3,), (99,), (3,)], "n int")
    assert sorted(map(tuple, reachable(table, starts).collect())) == [w for w in want if w[0] == 3]


def test_no_links_lead_nowhere(spark):
    assert reachable(spark.createDataFrame([], "a int, b int")).count() == 0


def test_ways_in_graph_patterns(spark):
    facts = [("a", "in", "b"), ("b", "in", "c"), ("c", "in", "a"), ("c", "in", "d"), ("x", "name", "b"), ("d", "size", "9")]
    triples = spark.createDataFrame([(s, p, o, "literal" if p == "size" else "iri", None) for s, p, o in facts],
                                    "s string, p string, o string, o_kind string, o_datatype string")
    within = patterns.OneOrMore("in")

    def found(*query):
        return rows_of(patterns.bgp(triples, list(query)))

    assert found(("a", within, "?area")) == [("a",), ("b",), ("c",), ("d",)]
    assert found(("?place", within, "d")) == [("a",), ("b",), ("c",)]
    assert found(("?x", "name", "?p"), ("?p", within, "?area"), ("?area", "size", "?n")) == [("x", "b", "d", "9")]
    assert found(("?p", within, "?p")) == [("a",), ("b",), ("c",)]
    assert patterns.bgp(triples, [("b", within, "a")]).count() == 1 and patterns.bgp(triples, [("d", within, "a")]).count() == 0


def test_areas_of_places(spark):
    raw = sale_rows(spark, [
        {"transaction_id": "1", "locality": " mill end", "town_city": "City of York", "district": "YORK", "county": "NORTH"},
        {"transaction_id": "2", "locality": "NA", "town_city": "north", "district": "", "county": "Isles"},
        {"transaction_id": "3", "locality": None, "town_city": "Isles", "district": None, "county": "york "}])
    links = {("MILL END", "YORK"), ("YORK", "YORK"), ("YORK", "NORTH"), ("NORTH", "ISLES"), ("ISLES", "YORK")}
    assert set(map(tuple, areas.area_links(raw).collect())) == links


def test_place_area_paths_equal_a_direct_search(spark, data_dir):
    rows = areas.Inputs(spark, data_dir).price_paid_raw.select(*areas.AREAS).distinct().collect()

    def place(text):
        name = "" if text is None or text in NA_TOKENS else text.strip().upper().removeprefix("CITY OF ").strip()
        return name or None

    places = [[p for p in map(place, r) if p] for r in rows]
    want = direct_search({link for p in places for link in zip(p, p[1:])})
    assert rows_of(areas.place_area_paths(spark, data_dir)) == [w for w in want if w[0] != w[1]]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_entries_equal_a_direct_search(spark):
    r = random.Random(3)
    words = ["".join(r.choice("abé") for _ in range(r.randrange(0, 7))) for _ in range(160)]
    names, entries = sorted({*words[:110], "x" * 5000}), [w.title() for w in words[110:]]
    table = spark.createDataFrame(list(enumerate([*entries, None])), "position int, name string")
    want = []
    for n in names:
        best = min((edits(n, e.lower()), i, e) for i, e in enumerate(entries) if e)
        want += [(n, best[2], best[0])] if best[0] <= 2 else []
    found = closest_entries(spark.createDataFrame([(n,) for n in [*names, None]], "name string"), table)
    assert rows_of(found) == sorted(want, key=repr) and 20 < len(want) < len(names)


def test_misspelt_place_names(spark, data_dir):
    found = areas.misspelt_place_names(spark, data_dir).collect()
    places = [(p.position, p.name) for p in areas.Inputs(spark, data_dir).place_names.collect()]
    assert {r.source for r in found} == {"price_paid", "additional_dwellings", "school_count"}
    for r in found:
        assert not any(p in r["name"] for _, p in places)
        n, _, name = min((edits(r["name"], p.lower()), i, p) for i, p in places)
        assert (r.suggestion, r.edits) == ((name, n) if n <= 2 else (None, None))


def test_sales_cube_equals_direct_totals(spark, data_dir, tmp_path):
    rows = [(r.town, r.year, (r.property_type or "").strip().upper(), (r.duration or "").strip().upper(), r.price)
            for r in sales.current_sales(spark, data_dir).where("town is not null").collect()]
    groups = defaultdict(list)
    for *values, price in rows:
        for kept in itertools.product((True, False), repeat=4):
            groups[tuple(v if k else None for v, k in zip(values, kept))].append(price)
    found = sales_cube.sales_cube(spark, data_dir, str(tmp_path)).collect()
    assert len(found) == len(groups)
    for *key, n, mean, median in found:
        prices = groups[tuple(key)]
        assert n == len(prices) and mean == pytest.approx(sum(prices) / n, rel=1e-15) and median in prices
        assert max(sum(p < median for p in prices), sum(p > median for p in prices)) <= 0.51 * n
    again = sales_cube.sales_cube(spark, "/no/such/folder", str(tmp_path))  # reads the saved totals only
    assert rows_of(again) == sorted(map(tuple, found), key=repr)


def test_cube_of_no_sales(spark):
    none = spark.createDataFrame([], "town string, year int, property_type string, duration string, price bigint")
    assert sales_cube.roll_up(sales_cube.sale_totals(none)).count() == 0


def addresses(spark, rows):
    return spark.createDataFrame(rows, "town string, street string, paon string, saon string")


def test_outcomes_are_counted_without_pairs(spark):
    r = random.Random(5)
    known, written = ([(r.choice("AB"), r.choice(["AB CD", "BA CD", "AB C", "AB CE", "X"]), r.choice(["1", "2", "F 1"]),
                        r.choice(["", "F"])) for _ in range(60)] for _ in range(2))
    want = Counter()
    for (t, s, p, f), (u, z, q, g) in itertools.product(set(written), set(known)):
        if t == u:
            street = 0 if s == z else 1 if sorted(s) == sorted(z) else 2 if s.rsplit(" ", 1)[0] + s.rsplit(" ", 1)[-1][0] == z.rsplit(
                " ", 1)[0] + z.rsplit(" ", 1)[-1][0] else 3
            house = 0 if (p, f) == (q, g) else 1 if f"{f} {p}".strip() == f"{g} {q}".strip() else 2
            want[street, house] += 1
    counts = linkage.outcome_counts(*(linkage._with_keys(addresses(spark, x)) for x in (written, known)))
    assert {(i, j): n for (i, j), n in want.items()} == {(i, j): counts[i, j] for i in range(4) for j in range(3) if counts[i, j]}


def test_miswritten_addresses_find_their_own(spark):
    # made-up addresses: twelve towns with up to 9 streets of up to 60 houses
    r = random.Random(6)
    streets = ["MILL LANE", "HIGH STREET", "THE GREEN", "PARK ROAD", "PARK ROW", "LONG WALK", "OAK AVENUE", "ELM GROVE", "QUAY"]
    known = sorted({(f"TOWN {r.randrange(12)}", r.choice(streets), str(r.randrange(1, 60)), r.choice(["", "", "FLAT 2"])) for _ in range(1500)})
    changed = {}
    for i, (town, street, paon, saon) in enumerate(known):
        new = [(town, street[1] + street[0] + street[2:], paon, saon), (town, " ".join([*street.split()[:-1], street.split()[-1][0]]), paon, saon),
               (town, street, f"{saon} {paon}".strip(), "")][i % 3]
        changed.setdefault(new, set()).add((street, paon, saon))
    new = [("TOWN 1", "NOWHERE", "7", ""), ("ELSEWHERE", "QUAY", "7", "")]
    found = linkage.match_addresses(addresses(spark, [*changed, *new, (None, "QUAY", "1", "")]), addresses(spark, known)).collect()
    match = {tuple(f)[:4]: (tuple(f)[4:7], f.probability) for f in found}
    assert len(found) == len(changed) + 2 and all(match[n] == ((None,) * 3, None) for n in new)
    right = sum(match[c][0] in origins for c, origins in changed.items())
    wrong = sum(match[c][1] is not None and match[c][0] not in origins for c, origins in changed.items())
    # PARK R is PARK ROAD or PARK ROW: where both have the house, neither is likely enough
    assert right >= 0.95 * len(changed) and wrong <= 0.005 * len(changed)
    assert linkage.match_addresses(addresses(spark, []), addresses(spark, known)).count() == 0
