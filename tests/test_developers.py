"""Linked spellings against a comparison of all pairs of names."""

from __future__ import annotations

import random
import re

import pytest

from tablelens.operators.components import connected_components
from tablelens.plans import developers
from tablelens.sources.tables import load_known
from tests.conftest import data_dir


def one_edit(a, b):
    """Whether ``a`` becomes ``b`` by one edit of letters."""
    if min(len(a), len(b)) < 5:
        return False
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        letters = all(a[i].isalpha() and b[i].isalpha() for i in at)
        return letters and (len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short and long[i].isalpha() for i in range(len(long)))


def all_pairs(counts):
    """The expected rows for a dictionary of names and listings."""
    cores = {name: re.sub(r"[\W_]", "", name.lower()) for name in counts}
    group = {name: {name} for name in counts}
    names = sorted(counts)
    for i, a in enumerate(names):
        for b in names[:i]:
            if cores[a] and cores[b] and group[a] is not group[b] and (cores[a] == cores[b] or one_edit(cores[a], cores[b])):
                group[a] |= group[b]
                for name in group[b]:
                    group[name] = group[a]
    main = lambda names: min(names, key=lambda n: (-counts[n], n))
    return sorted((n, main(group[n]), len(group[n]), sum(counts[m] for m in group[n])) for n in counts)


def test_names_match_all_pairs(spark):
    draw = random.Random(2)
    names = ["Acme Ltd", "ACME, Ltd.", "Acmo Ltd", "Amce Ltd", "Acm Ltd", "Acme Ltd 2", "Acme Ltd 3", "Ab", "ab", "Ac", "!!!", "???", "", "Żółw Gry", "żółw gry", "Żółq Gry", "12345", "12354"]
    for _ in range(150):
        name = list(draw.choice(["playhouse", "game loft9", "studio", "abcab"]))
        for _ in range(draw.randint(0, 3)):
            name[draw.randrange(len(name))] = draw.choice("abop 9")
        names.append("".join(name))
    counts = {name: draw.randint(1, 4) for name in names}
    rows = [(name,) for name, n in counts.items() for _ in range(n)] + [(None,)]
    found = developers.developer_names(spark.createDataFrame(rows, "developer string")).collect()
    assert sorted(map(tuple, found)) == all_pairs(counts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_names_of_whole_tables(spark, scale):
    rows = load_known(spark, data_dir(scale), "app_data").where("developer IS NOT NULL").groupBy("developer").count().collect()
    found = sorted(map(tuple, developers.app_developer_names(spark, data_dir(scale)).collect()))
    assert found == all_pairs({r["developer"]: r["count"] for r in rows})


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(300, 200), (200, 300), (7, 7), (None, 1)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(60)} | {200: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
