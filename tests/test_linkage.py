"""Tests for record linkage and patient identity resolution. All names are synthetic."""

import random
from collections import defaultdict
from datetime import date
from itertools import combinations, product

import pandas as pd
import pytest

from tests.support import create_df, record, run_sql, to_sorted_tuples
from wardlens.operators.components import connected_components
from wardlens.operators.near_duplicates import find_near_duplicate_groups
from wardlens.plans import patients
from wardlens.plans.cleaning_sql import KEY_COLUMNS_SQL
from wardlens.plans.tables_sql import MERGE_EXPORTS
from wardlens.plans.visits import (
    build_care_episodes,
    count_return_visits,
    link_reentered_admissions,
)


def reference_connected_components(neighbours):
    components = []
    unvisited = {node for node, adjacent in neighbours.items() if adjacent}
    while unvisited:
        component, frontier = set(), [unvisited.pop()]
        while frontier:
            node = frontier.pop()
            component.add(node)
            frontier += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        components.append(frozenset(component))
    return set(components)


def partition(pairs):
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def check_components(spark, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a] |= {b} - {a}
        neighbours[b] |= {a} - {b}
    actual = to_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "node long, other long"))
    )
    assert actual == sorted(
        (n, min(group))
        for group in reference_connected_components(neighbours)
        for n in group
    )


def test_connected_components_of_long_chain(spark):
    chain = random.Random(3).sample(range(2000), 2000)
    check_components(spark, list(zip(chain, chain[1:])))


def test_connected_components_of_random_graph_with_high_degree_node(spark, as_if_huge):
    rng = random.Random(4)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(70)]
    check_components(
        spark, edges + edges[:5] + [(999, 999)] + [(500, i) for i in range(450, 550)]
    )


def test_connected_components_of_empty_graph(spark):
    check_components(spark, [])


@pytest.mark.parametrize("source", ["small_dir", "odd_dir"])
def test_links_match_brute_force_pairwise_comparison(spark, request, source):
    data_dir = request.getfixturevalue(source)
    raw_keys = to_sorted_tuples(
        run_sql(f"SELECT {KEY_COLUMNS_SQL} FROM admissions", data_dir)
    )
    keys = sorted({tuple(map(repr, row)) for row in raw_keys})
    codes = pd.DataFrame(keys).apply(lambda column: column.factorize()[0]).to_numpy()
    neighbours = {
        key: {keys[j] for j in ((codes != code).sum(axis=1) == 1).nonzero()[0]}
        for key, code in zip(keys, codes)
    }
    groups = reference_connected_components(neighbours)
    linked_rows = to_sorted_tuples(link_reentered_admissions(spark, data_dir))
    actual = [(tuple(map(repr, row[:-3])), *row[-3:]) for row in linked_rows]
    assert (
        groups and partition((key, group_id) for key, *_, group_id in actual) == groups
    )
    expected = [
        (key, len(neighbours[key]), len(group)) for group in groups for key in group
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)


def test_near_duplicate_grouping_scales_to_large_cliques(spark):
    df = spark.range(30_000).selectExpr(
        "id AS room", "'x' AS name", "string(NULL) AS doctor"
    )
    counts_df = (
        find_near_duplicate_groups(df)
        .groupBy("n_links", "group_size", "group_id")
        .count()
    )
    assert to_sorted_tuples(counts_df.drop("group_id")) == [(29_999, 30_000, 30_000)]


@pytest.mark.parametrize(
    "next_admission, followed",
    [
        ("01/05/2022", 0),
        ("01/07/2022", 0),
        ("01/08/2022", 1),
        ("02/07/2022", 1),
        ("02/08/2022", 0),
    ],
)
def test_counts_return_visits_within_thirty_days_of_discharge(
    spark, next_admission, followed
):
    dates = {"date_of_admission": next_admission, "discharge_date": "12/31/2022"}
    df = create_df(
        spark, [record(), record(name=" ANN__lee", hospital="South", **dates)]
    )
    assert (
        count_return_visits(df).where("hospital = 'North'").first().n_followed
        == followed
    )


def resolve_patient_groups(spark, people):
    """Resolve patient identities and return the expected groups, actual groups and match methods."""
    rows = [
        (person, overrides)
        for person, visits in enumerate(people)
        for overrides in visits
    ]
    df = create_df(
        spark,
        [record(**overrides, room_number=i) for i, (_, overrides) in enumerate(rows)],
    )
    resolved = patients.identify_patients(df).select(
        "room_number", "patient_id", "matched_by"
    )
    resolved = to_sorted_tuples(resolved)
    expected = partition((i, person) for i, (person, _) in enumerate(rows))
    return (
        expected,
        partition(row[:2] for row in resolved),
        [row[2] for row in resolved],
    )


def test_name_variants_and_missing_fields_resolve_to_one_patient_id(spark):
    zoe = {"name": "Zoé Łukas"}
    visits = [
        zoe,
        {"name": " ZOE\u0301__ŁUKAS"},
        {"name": "zoe\u00a0lukas - moved to bed 4"},
        zoe | {"age": 41, "date_of_admission": "03/01/2024"},
        zoe | {"gender": None},
        zoe | {"gender": "M", "blood_type": "A +"},
        zoe | {"blood_type": "Unknown", "age": -1},
        {"name": "Zoe Luks"},
        {"name": "Zoe Lukaas"},
        {"name": "Zoe Lucas"},
        {"name": "Zeo Lukas"},
    ]
    expected, actual, match_methods = resolve_patient_groups(spark, [visits])
    assert actual == expected
    assert (
        match_methods == ["traits"] * 4 + ["partial_traits"] * 3 + ["similar_name"] * 4
    )


def test_name_collisions_placeholders_and_ambiguous_matches_are_not_merged(
    spark, as_if_huge
):
    people = [
        [{}] * 3,
        [{"age": 70}],
        [{"gender": "Male"}],
        [{"blood_type": "AB-"}],
        [{"blood_type": None}],
        [{"name": "Ann Lei"}] * 3,
        [{"name": "Ann Le", "age": 20}],
        *[
            [{"name": name}]
            for name in ("Unknown Patient", "unknown__patient", "_", None) * 8
        ],
    ]
    expected, actual, match_methods = resolve_patient_groups(spark, people)
    assert actual == expected and match_methods[-32:] == ["unidentified"] * 32


def test_typo_detection_uses_relative_name_frequency(spark):
    expected, actual, _ = resolve_patient_groups(
        spark, [[{}] * 20 + [{"name": "Ann Lei"}] * 3]
    )
    assert actual == expected


def test_dash_suffix_is_stripped_only_if_base_name_is_known(spark):
    people = [
        [{"name": "Mary Smith - Jones"}] * 2,
        [{"name": "Mary Smith - Brown"}],
        [
            {"name": "Mary Smith", "age": 80},
            {"name": "Mary Smith - see chart", "age": None},
        ],
        [{"name": "Unknown Patient - found outside"}],
        [{"name": "Unknown Patient - found outside"}],
    ]
    expected, actual, _ = resolve_patient_groups(spark, people)
    assert actual == expected


def test_fuzzy_name_match_requires_supporting_evidence(spark):
    tim = {"name": "Tim Hall", "doctor": "A"}
    tom = {"name": "Tom Hall", "doctor": "B"}
    expected, actual, _ = resolve_patient_groups(spark, [[tim], [tom]])
    assert actual == expected
    others = [
        [{"name": f"{first_name} Other", "age": age}]
        for first_name, age in (("Tim", 9), ("Tom", 70))
    ]
    expected, actual, _ = resolve_patient_groups(
        spark, [[tim] * 6, [tom | {"doctor": "A"}], *others]
    )
    assert actual == expected


def test_pairwise_precision_and_recall_with_similar_names(spark):
    rng = random.Random(6)
    first_names = "tim tom kim jim jan jon ann anna".split()
    last_names = "hall hill bell ball lee lea".split()
    traits = list(
        product(first_names, last_names, ["O+", "A+", "B-"], range(1930, 2010, 5))
    )

    def generate_visits(first_name, last_name, blood_type, birth_year):
        name = f"{first_name} {last_name}"
        doctor = str(rng.randrange(200))
        for _ in range(rng.randint(1, 5)):
            typo_index = rng.randrange(len(name))
            misspelled_name = (
                name[:typo_index]
                + rng.choice("qxz")
                + name[typo_index + rng.randrange(2) :]
            )
            recorded_name = misspelled_name if rng.random() < 0.05 else name
            yield {
                "name": recorded_name,
                "age": 2022 - birth_year,
                "blood_type": blood_type,
                "doctor": doctor,
            }

    groupings = resolve_patient_groups(
        spark, [list(generate_visits(*person)) for person in rng.sample(traits, 1000)]
    )[:2]
    expected, actual = (
        {pair for group in g for pair in combinations(sorted(group), 2)}
        for g in groupings
    )
    assert len(expected & actual) >= 0.98 * len(actual) and len(
        expected & actual
    ) >= 0.97 * len(expected)


def test_visits_merge_into_episodes_and_overlapping_nights_count_once(spark):
    def make_visit(admitted, discharged, **overrides):
        return record(
            date_of_admission=f"{admitted}/2022",
            discharge_date=f"{discharged}/2022",
            **overrides,
        )

    rows = [
        make_visit("01/01", "01/21"),
        make_visit("01/01", "01/21", billing_amount=250.005),
        make_visit("01/05", "01/06", hospital="South", billing_amount=-4.0),
        make_visit("02/20", "02/22", hospital=None, survived="No"),
        make_visit("03/25", "03/25", billing_amount=None),
        make_visit("01/01", "01/02", name="Unknown_Patient"),
    ]
    assert to_sorted_tuples(
        build_care_episodes(create_df(spark, rows)).drop("gender", "blood_type")
    ) == [
        ("ann lee", date(2022, 1, 1), date(2022, 2, 22), 3, 2, 22, 350.01, True),
        ("ann lee", date(2022, 3, 25), date(2022, 3, 25), 1, 1, 0, None, False),
    ]


def test_conflicting_age_across_exports_does_not_split_patient(spark):
    main_df = create_df(spark, [record(), record(room_number=2, age=35)])
    extract_df = create_df(spark, [record(room_number=2)], "admissions_extract")
    identified_df = patients.identify_patients_across_exports(main_df, extract_df)
    assert (
        identified_df.count(),
        identified_df.select("patient_id").distinct().count(),
    ) == (2, 1)


def test_resolves_synthetic_population_without_false_merges(spark):
    rng = random.Random(5)

    def generate_visits():
        name = " ".join("".join(rng.choices("abdeiklmnorstuv", k=6)) for _ in range(2))
        birth_year = rng.randrange(1930, 2010)
        blood_type = rng.choice(["O+", "A+", "B-"])
        for _ in range(rng.randint(1, 5)):
            year = rng.randrange(2019, 2025)
            typo_index = rng.randrange(len(name))
            yield {
                "name": (
                    name[:typo_index] + name[typo_index + 1 :]
                    if rng.random() < 0.05
                    else name
                ),
                "age": year - birth_year - rng.randrange(2),
                "date_of_admission": f"06/01/{year}",
                "blood_type": None if rng.random() < 0.05 else blood_type,
            }

    expected, actual, _ = resolve_patient_groups(
        spark, [list(generate_visits()) for _ in range(2000)]
    )
    person_by_visit = {visit: person for person in expected for visit in person}
    assert all(
        len({person_by_visit[visit] for visit in group}) == 1 for group in actual
    )
    assert len(expected & actual) >= 0.98 * len(expected)


@pytest.mark.parametrize("source", ["small_dir", "odd_dir"])
def test_every_admission_in_both_exports_gets_one_patient_id(spark, request, source):
    data_dir = request.getfixturevalue(source)
    identified = patients.resolve_patient_identities(spark, data_dir).toArrow()
    merged = identified.drop_columns(["patient_id", "matched_by"])
    assert repr(to_sorted_tuples(merged)) == repr(
        to_sorted_tuples(run_sql(MERGE_EXPORTS, data_dir))
    )
    assert identified["patient_id"].null_count == 0

    visit_counts = identified.group_by(["medical_condition", "patient_id"]).aggregate(
        [([], "count_all")]
    )
    counts_by_condition = defaultdict(list)
    for condition, _, n in to_sorted_tuples(visit_counts):
        counts_by_condition[condition].append(n)
    expected = {
        (c, sum(counts), len(counts), sum(n > 1 for n in counts))
        for c, counts in counts_by_condition.items()
    }
    assert (
        set(to_sorted_tuples(patients.patients_by_condition(spark, data_dir)))
        == expected
    )
