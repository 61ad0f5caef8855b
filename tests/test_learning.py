"""Tests for the models using held-out data, brute-force references and synthetic people with known identities."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest

from starboard.learning import sectors
from starboard.learning.demand import JOINT_TERMS, DemandModel
from starboard.learning.identities import resolve_people
from starboard.learning.recommender import PRIOR_LINKS, recommend
from starboard.model import DIM_APPLICANT, DIM_LOCATION, FACT_APPLICANT
from starboard.plans import predictions
from starboard.plans.shared_sql import LATEST_DELIVERIES
from tests.support import make_df, make_posting, collect_rows, run_sql, write_tables


def test_sector_model_beats_majority_class_baseline(spark, sample_dir):
    labels_sql = (
        "SELECT sector FROM postings WHERE sector != '' AND landed_at < '2024-10-01'"
    )
    label_counts = Counter(
        sector for (sector,) in collect_rows(run_sql(labels_sql, sample_dir))
    )
    [(n_postings,)] = collect_rows(run_sql("SELECT count(*) FROM postings", sample_dir))
    result = predictions.predict_missing_sector(spark, sample_dir).collect()
    assert (
        len({(row.load_id, row.doc_no) for row in result})
        == len(result)
        == n_postings - label_counts.total()
    )
    assert all(
        row.predicted_sector in label_counts and 0 <= row.confidence <= 1
        for row in result
    )

    held_out = [row for row in result if row.sector]
    baseline = fmean(
        row.sector == label_counts.most_common(1)[0][0] for row in held_out
    )
    assert (
        fmean(row.sector == row.predicted_sector for row in held_out) > baseline + 0.25
    )


def test_sector_model_trains_only_on_labels_before_cutoff(spark, tmp_path):
    before_cutoff = (
        [("Van Loader", "Logistics")] * 3
        + [("Nurse", "Care")] * 2
        + [("NURSE", ""), (None, None)]
    )
    at_cutoff = [("nurse", "Mining")] * 9 + [("Miner", "Mining"), ("", None)]
    postings = [
        {"load_id": "a", "doc_no": i, "title": title, "sector": sector}
        | {
            "landed_at": datetime(2024, 10, 1)
            - timedelta(seconds=i < len(before_cutoff))
        }
        for i, (title, sector) in enumerate(before_cutoff + at_cutoff)
    ]
    result = predictions.predict_missing_sector(
        spark, write_tables(tmp_path, postings=postings)
    )
    predicted = collect_rows(
        result.orderBy("doc_no").select("predicted_sector", "confidence")
    )
    nurse_prediction = predicted[0]
    fallback = ("Logistics", 0.6)
    assert nurse_prediction[0] == "Care"
    assert predicted == [
        nurse_prediction,
        fallback,
        *[nurse_prediction] * 9,
        fallback,
        fallback,
    ]


@pytest.mark.parametrize("broad_sectors", [2, 64])
def test_sector_posteriors_match_reference_naive_bayes_including_long_titles(
    spark, monkeypatch, broad_sectors
):
    monkeypatch.setattr(sectors, "BROAD_SECTORS", broad_sectors)
    rng = random.Random(1)
    long_title = " ".join(f"t{i}" for i in range(900))
    titles = [
        " ".join({f"w{int(rng.paretovariate(0.6))}" for _ in range(3)})
        for _ in range(150)
    ]
    labelled = [(title, f"s{rng.randrange(7)}") for title in titles[:100]] + [
        (long_title, "x"),
        (f"{long_title} w1", "y"),
    ]
    sector_counts = Counter(sector for _, sector in labelled)
    word_counts = Counter(
        (word, sector) for title, sector in labelled for word in title.split()
    )

    def compute_posteriors(title: str) -> dict[str, float]:
        log_scores = {
            sector: math.log(count / len(labelled))
            for sector, count in sector_counts.items()
        }
        for sector, log_prior in log_scores.items():
            scale = sectors.PRIOR_ROWS * math.exp(log_prior)
            log_scores[sector] += sum(
                math.log1p(word_counts[word, sector] / scale) for word in title.split()
            )
        weights = {
            sector: math.exp(score - max(log_scores.values()))
            for sector, score in log_scores.items()
        }
        return {
            sector: weight / sum(weights.values()) for sector, weight in weights.items()
        }

    model = sectors.train_sector_model(
        make_df(spark, labelled, "title string, sector string")
    )
    test_df = make_df(
        spark, [(title,) for title in (*titles, "", f"{long_title} w1")], "title string"
    )
    for title, sector, confidence in collect_rows(
        sectors.with_predicted_sector(test_df, model)
    ):
        expected = compute_posteriors(title)
        assert [confidence, confidence] == pytest.approx(
            [expected[sector], max(expected.values())], abs=1e-5
        )


def test_rare_term_beyond_joint_term_limit_affects_prediction(spark):
    common_titles = [
        " ".join(f"w{word}" for word in range(start, start + 20))
        for start in range(0, JOINT_TERMS + 40, 20)
    ]
    schema = "title string, n_applicants int, active_days int"
    schema += ", company string, sector string, city string, status string"
    model = DemandModel.train(
        make_df(
            spark,
            [(title, 2) for title in common_titles] * 5 + [("astronaut", 500)] * 4,
            schema,
        )
    )
    predicted = model.predict(make_df(spark, [("astronaut",), ("unseen",)], schema))
    predicted_by_title = dict(
        collect_rows(predicted.select("title", "predicted_applicants"))
    )
    assert predicted_by_title["astronaut"] > 2 * predicted_by_title["unseen"]


def test_demand_model_beats_mean_baseline(spark, sample_dir):
    adverts = f"WITH {LATEST_DELIVERIES} SELECT adverts.id, n_applicants, landed_at < '2024-10-01' FROM last_deliveries"
    adverts = collect_rows(run_sql(adverts, sample_dir))
    mean = fmean(math.log1p(n) for _, n, is_training in adverts if is_training)
    result = collect_rows(predictions.predict_applicant_count(spark, sample_dir))
    assert sorted(row[:2] for row in result) == sorted(
        row[:2] for row in adverts if not row[2]
    )

    msle = fmean(
        (math.log1p(predicted) - math.log1p(n)) ** 2 for _, n, predicted in result
    )
    assert msle < 0.9 * fmean((mean - math.log1p(n)) ** 2 for _, n, _ in result)


def test_demand_model_handles_edge_case_adverts(spark, awkward_dir):
    result = collect_rows(
        predictions.predict_applicant_count(spark, awkward_dir, datetime(2024, 4, 7))
    )
    assert result and all(0 <= predicted <= 10 for _, _, predicted in result)


@pytest.mark.parametrize(
    ("n_early", "sector", "applicants"),
    [(0, None, None), (1, "Food", pytest.approx(1))],
)
def test_models_handle_zero_or_one_training_row(
    spark, tmp_path, n_early, sector, applicants
):
    times = [datetime(2024, 1, 1)] * n_early + [datetime(2024, 12, 1)]
    postings = [
        {"load_id": "a", "doc_no": n, "landed_at": time, **make_posting(f"j{n}")}
        for n, time in enumerate(times)
    ]
    folder = write_tables(tmp_path, postings=postings)
    assert [
        row.predicted_sector
        for row in predictions.predict_missing_sector(spark, folder).collect()
    ] == [sector]
    assert [
        row[2]
        for row in collect_rows(predictions.predict_applicant_count(spark, folder))
    ] == [applicants]


def test_recommendations_match_brute_force_top_k(spark, without_broadcast):
    rng = random.Random(4)
    companies_by_person = {
        person: set(rng.choices(range(40), range(40, 0, -1), k=rng.randint(1, 6)))
        for person in range(200)
    }
    companies_by_person |= {200: set(range(42)), 201: set(range(3, 42)), 202: {99}}
    popularity = Counter(
        company for companies in companies_by_person.values() for company in companies
    )
    anchors = {
        person: max(companies, key=lambda c: (popularity[c], c))
        for person, companies in companies_by_person.items()
    }
    link_weights = defaultdict(Counter)
    for person, companies in companies_by_person.items():
        for company in companies - {anchors[person]}:
            link_weights[anchors[person]][company] += len(companies) ** -0.5
            link_weights[company][anchors[person]] += len(companies) ** -0.5

    pairs = [
        (person, company)
        for person, companies in companies_by_person.items()
        for company in companies
    ]
    result = defaultdict(list)
    for person, *rest in sorted(
        collect_rows(
            recommend(make_df(spark, pairs * 2, "applicant long, company long"), 5)
        )
    ):
        result[person].append(rest)
    for person, companies in companies_by_person.items():
        anchor_weights = link_weights[anchors[person]]
        scores = {
            company: (anchor_weights[company] + PRIOR_LINKS * n / len(pairs))
            / (anchor_weights.total() + PRIOR_LINKS)
            for company, n in popularity.items()
            if company not in companies
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        ranks, recommended, actual_scores = zip(*result[person])
        assert ranks == tuple(range(1, len(top_scores) + 1)) and len(
            set(recommended)
        ) == len(top_scores)
        assert (
            list(actual_scores)
            == pytest.approx(top_scores)
            == [scores[company] for company in recommended]
        )


def test_recommendations_beat_popularity_baseline_on_later_applications(
    spark, sample_dir
):
    first_seen_sql = """SELECT dim_applicant_id, dim_company_id, min(insert_date) < '2023-07-01' FROM fact_job_applicant
        WHERE dim_applicant_id IS NOT NULL AND dim_company_id IS NOT NULL GROUP BY ALL"""
    pairs = collect_rows(run_sql(first_seen_sql, sample_dir))
    train_pairs, test_pairs = (
        {pair[:2] for pair in pairs if pair[2] == is_training}
        for is_training in (True, False)
    )
    by_popularity = [
        company
        for company, _ in Counter(company for _, company in train_pairs).most_common()
    ]
    baseline = {
        (person, company)
        for person in {person for person, _ in train_pairs}
        for company in [
            company for company in by_popularity if (person, company) not in train_pairs
        ][:5]
    }
    recommended = {
        (row[0], row[2])
        for row in collect_rows(predictions.recommend_companies(spark, sample_dir))
    }
    assert len(recommended) == len(baseline) and not recommended & train_pairs
    assert len(recommended & test_pairs) > 2 * len(baseline & test_pairs)


def resolve_application_rows(spark, applications) -> list:
    """Run identity resolution on (first name, last name, date, age, city) tuples and return rows in input order."""
    facts = [
        {
            **dict.fromkeys(
                (FACT_APPLICANT.key, DIM_APPLICANT.key, DIM_LOCATION.key), i
            ),
            "application_date_id": day and (day - date(2008, 12, 31)).days,
            "age": age,
        }
        for i, (_, _, day, age, _) in enumerate(applications)
    ]
    people = resolve_people(
        make_df(spark, facts, FACT_APPLICANT.schema),
        make_df(
            spark,
            [(i, *row[:2]) for i, row in enumerate(applications)],
            DIM_APPLICANT.schema,
        ),
        make_df(
            spark,
            [(i, row[4]) for i, row in enumerate(applications)],
            DIM_LOCATION.schema,
        ),
    )
    return people.orderBy(FACT_APPLICANT.key).collect()


def test_identity_resolution_applies_each_matching_rule(spark, without_broadcast):
    cases = [
        (("Zoé", "O'Neil", date(2020, 9, 1), 30, "Lyon"), (0, "age")),
        (("ZOE ", "ONeil", date(2021, 2, 1), 30, "Nice"), (0, "age")),
        (("Zoé", "o neil", date(2025, 9, 9), 35, "LYON"), (0, "age")),
        (("Zoe", "ONeil", date(2031, 9, 1), 41, "Brest"), (3, "age")),
        (("Zoe", "ONeil", date(2022, 5, 1), 55, "Metz"), (4, "age")),
        (("Zoe", "ONeil", date(2020, 9, 1), 999, "Metz"), (4, "place")),
        (("Zoe", "ONeil", date(2022, 6, 1), None, "Paris"), (4, "time")),
        (("Zoe", "ONeil", None, 55, None), (0, "name")),
        (("Bo", "Lane", date(2020, 1, 1), None, "Lyon"), (8, "name")),
        (("BO", "LANE", None, -1, "Nice"), (8, "name")),
        (("Al", "Lane", date(2020, 3, 1), 30, "Lyon"), (10, "age")),
        (("Al", "Lane", date(2020, 8, 1), 29, "Lyon"), (11, "age")),
        ((None, "Lane", date(2020, 1, 1), 30, "Lyon"), (None, None)),
        ((" ", "Lane", date(2020, 1, 1), 30, "Lyon"), (None, None)),
    ]
    applications, expected = zip(*cases)
    assert (
        tuple(
            (row.person_id, row.matched_by)
            for row in resolve_application_rows(spark, applications)
        )
        == expected
    )


def test_separates_same_name_by_home_city_without_splitting_on_relocation(spark):
    def make_applications(name: str, city: str, year: int, *months: int) -> list[tuple]:
        return [
            (name, "Lane", date(year, month, 5), year - 1990, city) for month in months
        ]

    people = [
        make_applications("Ada", "Lyon", 2021, 1, 3, 5, 7)
        + make_applications("Ada", "Nice", 2021, 4),
        make_applications("Ada", "Oslo", 2021, 2, 4, 6),
        make_applications("Bo", "Lyon", 2021, 1, 3, 5)
        + make_applications("Bo", "Oslo", 2021, 8, 10, 12),
        make_applications("Cy", "Lyon", 2021, 1, 2),
        make_applications("Cy", "Oslo", 2023, 1, 2),
    ]
    resolved = iter(
        resolve_application_rows(
            spark, [application for person in people for application in person]
        )
    )
    ids_per_person = [{next(resolved).person_id for _ in person} for person in people]
    assert all(len(ids) == 1 for ids in ids_per_person) and len(
        set.union(*ids_per_person)
    ) == len(people)


def test_identity_resolution_precision_and_recall_with_many_shared_names(spark):
    rng = random.Random(6)
    name_transforms = [
        str,
        str,
        str.upper,
        str.lower,
        lambda name: f"{name} ",
        lambda name: name.replace("e", "é"),
    ]
    true_ids, applications = [], []
    for person in range(600):
        name, home_city = (
            f"Name{rng.randrange(15)}",
            f"Surname{rng.randrange(15)}",
        ), f"City{rng.randrange(30)}"
        birth_date = date(1955, 1, 1) + timedelta(rng.randrange(15_000))
        start = date(2015, 1, 1) + timedelta(rng.randrange(3000))
        for _ in range(rng.randint(1, 12)):
            day = start + timedelta(rng.randrange(500))
            age = (
                day.year
                - birth_date.year
                - ((day.month, day.day) < (birth_date.month, birth_date.day))
            )
            city = home_city if rng.random() < 0.7 else f"City{rng.randrange(30)}"
            true_ids.append(person)
            applications.append(
                (
                    *map(rng.choice(name_transforms), name),
                    day,
                    age if rng.random() < 0.9 else None,
                    city,
                )
            )

    def count_pairs(labels) -> int:
        return sum(math.comb(size, 2) for size in Counter(labels).values())

    predicted_ids = [
        row.person_id for row in resolve_application_rows(spark, applications)
    ]
    true_positives = count_pairs(zip(true_ids, predicted_ids, strict=True))
    assert true_positives / count_pairs(predicted_ids) > 0.9
    assert true_positives / count_pairs(true_ids) > 0.9


def test_each_fact_is_resolved_once_with_consistent_person_attributes(spark, data_dir):
    people = predictions.resolve_applicant_identities(spark, data_dir).collect()
    facts = collect_rows(
        run_sql(
            "SELECT fact_job_applicant_id, dim_applicant_id FROM fact_job_applicant",
            data_dir,
        )
    )
    assert Counter(row[:2] for row in people) == Counter(facts)
    person_attributes = {
        (row.person_id, row.person_name, row.birth_year) for row in people
    }
    assert len(person_attributes) == len({row.person_id for row in people})
