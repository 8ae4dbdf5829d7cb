"""Validate models and estimators against holdout data or reference implementations."""

import itertools
import math
import random
from datetime import date, timedelta

import numpy
import pandas
import pytest

from griya.jobs import history, imputation, modelling, monitoring
from griya.jobs.sql import load_statements
from griya.models import price
from griya.models.chained import with_chained_estimates
from griya.models.least_squares import compute_repeat_sales_index
from griya.models.stored import StoredModel
from griya.plans.completion import impute_with_chained_equations
from griya.plans.history import estimate_distinct_ads
from griya.rules import Rules
from griya.schemas import INPUT_TABLE_SCHEMAS, MODEL_FEATURES
from griya.sources.tables import create_constant_table, read_table
from tests.expected import assert_rows_close, connect
from tests.tables import (
    make_house,
    make_edge_case_tables,
    make_staging_df,
    write_tables,
)


def stated(data_dir: str, statement_name: str) -> pandas.DataFrame:
    return connect(data_dir).sql(load_statements()[statement_name]).df()


def rmse(errors) -> float:
    return math.sqrt(numpy.mean(numpy.square(errors)))


def test_trained_model_beats_mean_baseline_on_later_batches(spark, sample_dir):
    scored = modelling.train_price_model(spark, sample_dir).toPandas()
    batches = sorted(stated(sample_dir, "reloaded_batches").batch_id)
    houses = stated(sample_dir, "scoped_houses").query("150 < price < 10000")
    train = scored.query("cohort == 'ref'")
    holdout = scored.query("cohort == 'curr'")
    assert sorted(scored.row_seq) == sorted(houses.row_seq)
    assert set(train.row_seq) == set(
        houses.row_seq[houses.batch_id.isin(batches[: math.ceil(len(batches) / 2)])]
    )
    assert rmse(holdout.prediction - holdout.price) < 0.6 * rmse(
        train.price.mean() - holdout.price
    )


def test_reloaded_model_matches_fitted_model_on_edge_cases(spark, odd_dir, tmp_path):
    houses = read_table(spark, odd_dir, "scored_cohorts").drop("prediction")
    model = price.PriceModel.fit(
        houses.where("cohort = 'ref' AND price > 0"), max_depth=2, trees=3
    )
    model.save(str(tmp_path))
    scores = (
        price.PriceModel.load(spark, str(tmp_path))
        .score(houses)
        .select("score_id", "prediction")
        .collect()
    )
    assert_rows_close(
        scores, model.score(houses).select("score_id", "prediction").collect()
    )
    assert len(scores) == houses.count() and all(
        math.isfinite(row.prediction) for row in scores
    )


def test_tuning_saves_model_with_lowest_cv_rmse(spark, sample_dir, tmp_path):
    report = modelling.tune_price_model(spark, sample_dir, str(tmp_path)).collect()
    prices = (
        connect(sample_dir)
        .table("scored_cohorts")
        .df()
        .query("cohort == 'ref' and 150 < price < 10000")
        .price
    )
    assert [row[:3] for row in report] == [
        (depth, trees, len(prices)) for depth in (3, 5) for trees in (20, 50)
    ]
    (best,) = (row for row in report if row.chosen)
    assert best.cv_rmse == min(row.cv_rmse for row in report) < 0.6 * prices.std()
    saved_model = price.PriceModel.load(spark, f"{tmp_path}/tuned_price_model").trees
    assert (saved_model.getMaxDepth(), saved_model.getNumTrees) == best[:2]


def test_cross_validation_matches_fitting_smaller_ensemble_separately(spark, odd_dir):
    houses = read_table(spark, odd_dir, "scored_cohorts").where("price > 0")
    houses = houses.selectExpr("* EXCEPT (prediction)", "pmod(score_id, 2) AS fold")
    errors = []
    for fold in (0, 1):
        model = price.PriceModel.fit(
            houses.where(f"fold != {fold}"), max_depth=2, trees=2, step=0.1
        )
        errors += [
            row.prediction - row.price
            for row in model.score(houses.where(f"fold = {fold}")).collect()
        ]
    assert price.cross_validate(houses, [2], [2, 4], folds=2, step=0.1)[
        2, 2
    ] == pytest.approx(rmse(errors))


def test_better_model_is_promoted_and_used_for_scoring(spark, sample_dir, tmp_path):
    scoring_log = (
        connect(sample_dir).table("scored_cohorts").to_arrow_table().to_pylist()
    )
    baseline_nodes = [{"node_id": 1, "tree_no": 0, "slot": 1, "leaf_value": 1500.0}]
    data_dir = write_tables(
        tmp_path,
        scored_cohorts=scoring_log,
        price_model_nodes=baseline_nodes,
        staged_listings=[make_house(1)],
    )
    stored, retrained = modelling.retrain_and_promote_model(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    holdout = (
        pandas.DataFrame(scoring_log)
        .query("cohort == 'curr' and score_id % 5 == 0 and 150 < price < 10000")
        .price
    )
    assert stored == (
        "stored",
        len(holdout),
        pytest.approx(rmse(holdout - 1500)),
        False,
    )
    assert retrained.promoted and retrained.rmse < 0.6 * holdout.std()
    scored = monitoring.score_feature_table(
        spark, data_dir, models_dir=f"{tmp_path}/out/models"
    )
    assert scored.first().prediction < 1500


def test_model_is_not_promoted_without_improvement(spark, tmp_path):
    scoring_log = [
        {"score_id": n, "cohort": "curr", "price": 700, "luas_tanah": n}
        for n in range(10)
    ]
    zero_error_nodes = [{"node_id": 1, "tree_no": 0, "slot": 1, "leaf_value": 700.0}]
    data_dir = write_tables(
        tmp_path, scored_cohorts=scoring_log, price_model_nodes=zero_error_nodes
    )
    report = modelling.retrain_and_promote_model(spark, data_dir, f"{tmp_path}/out")
    assert report.collect() == [("stored", 2, 0.0, True), ("retrained", 2, 0.0, False)]
    assert isinstance(
        price.load_current_model(spark, f"{tmp_path}/out/models"), StoredModel
    )


def test_stored_model_matches_tree_traversal(spark, odd_dir):
    nodes = {
        (node["tree_no"], node["slot"]): node
        for node in make_edge_case_tables()["price_model_nodes"]
    }

    def traverse(row: dict, tree_no: int, slot: int = 1) -> float:
        node = nodes.get((tree_no, slot), {})
        if node.get("feature") is None:
            return node.get("leaf_value") or 0.0
        value = None if node["feature"] == "price" else row[node["feature"]]
        if value is None or value != value:
            go_left = node["missing_left"]
        elif node["feature"] == "kecamatan":
            go_left = value == node["category"]
        else:
            go_left = node["threshold"] is not None and value < node["threshold"]
        return traverse(row, tree_no, 2 * slot + (not go_left))

    model = StoredModel.from_nodes(read_table(spark, odd_dir, "price_model_nodes"))
    for row in model.score(
        read_table(spark, odd_dir, "scored_cohorts").drop("prediction")
    ).collect():
        assert row.prediction == pytest.approx(
            sum(traverse(row.asDict(), tree) for tree in {tree for tree, _ in nodes})
        )


def test_price_index_matches_regression_on_all_pairs(spark, data_dir):
    sightings = (
        stated(data_dir, "priced_sightings")
        .query("150 < price < 10000")
        .merge(stated(data_dir, "crawl_dates"))
    )
    sorted_sightings = sightings.sort_values(["week_start", "batch_id", "row_seq"])
    latest = sorted_sightings.drop_duplicates(["id_iklan", "week_start"], keep="last")
    log_price_diffs = numpy.log(latest.price).groupby(latest.id_iklan).diff().dropna()
    design = (
        pandas.get_dummies(latest.week_start)
        .astype(float)
        .groupby(latest.id_iklan)
        .diff()
        .dropna()
    )
    design = design.loc[:, design.any()]
    week_effects = [
        0,
        *numpy.linalg.lstsq(design.iloc[:, 1:], log_price_diffs, rcond=None)[0],
    ]
    expected = list(
        zip(
            design.columns.date,
            map(int, design.abs().sum()),
            100 * numpy.exp(week_effects),
        )
    )
    assert_rows_close(
        history.repeat_ad_price_index(spark, data_dir).collect(), expected
    )


def test_price_index_is_null_for_weeks_disconnected_from_base_week(spark):
    weeks = [date(2025, 1, 6) + timedelta(weeks=n) for n in range(5)]
    observations = [
        ("a", 0, 100),
        ("a", 4, 120),
        ("b", 1, 100),
        ("b", 2, 300),
        ("c", 3, 100),
        ("c", 4, 200),
    ]
    rows = [
        (ad, week, n, str(weeks[week]), asking_price)
        for n, (ad, week, asking_price) in enumerate(observations)
    ]
    sightings = create_constant_table(
        spark,
        rows,
        "id_iklan string, batch_id int, row_seq int, week_start date, price int",
    )
    expected = list(zip(weeks, [1, 1, 1, 1, 2], [100.0, None, None, 60.0, 120.0]))
    assert_rows_close(compute_repeat_sales_index(sightings).collect(), expected)


def test_furnishing_classifier_beats_chance_on_holdout(spark, sample_dir):
    scored = modelling.learn_missing_furnishing(spark, sample_dir).toPandas()
    assert (
        len(scored) == len(stated(sample_dir, "scoped_houses"))
        and scored.p_furnished.between(0, 1).all()
    )
    holdout = scored.query("row_role == 'test'")
    is_furnished = holdout.furnishing == "Furnished"
    auc = (
        holdout.p_furnished.rank()[is_furnished].mean() - (is_furnished.sum() + 1) / 2
    ) / (~is_furnished).sum()
    assert (holdout.row_seq % 5 == 0).all() and auc >= 0.6


def test_segments_are_compact_and_ordered_by_price(spark, sample_dir):
    houses = modelling.market_segments(spark, sample_dir).toPandas()
    log_features = numpy.log(houses[["price", "luas_bangunan", "luas_tanah"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(houses.segment).mean().to_numpy()
    squared_distances = numpy.square(points.to_numpy()[:, None] - centroids).sum(axis=2)
    assert list(houses.groupby("segment").price.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert numpy.mean(squared_distances.argmin(axis=1) + 1 == houses.segment) >= 0.95
    assert (
        squared_distances[houses.index, houses.segment - 1].sum() <= 0.25 * points.size
    )


def test_models_recover_ground_truth_from_synthetic_data(spark, tmp_path):
    rng = random.Random(2)
    sizes = [30, 60, 120, 240, 480]
    rows, ground_truth = [], {}
    for n in range(600):
        size = rng.choice(sizes)
        is_furnished = rng.random() < 0.5
        ground_truth[n] = (sizes.index(size) + 1, is_furnished)
        label = rng.choice(
            [None, *["Furnished" if is_furnished else "Unfurnished"] * 3]
        )
        areas = dict.fromkeys(["luas_tanah", "luas_bangunan"], f"{size} m²")
        noise = {
            "alamat": f"{rng.choice(['Aru', 'Aru', '', n])}, Tangerang",
            "daya_listrik": rng.choice([None, "900"]),
        }
        asking_price = f"{size * (13 if is_furnished else 10) + rng.randrange(9)} Juta"
        rows.append(
            make_house(
                n,
                batch_id=n % 4,
                harga=asking_price,
                kondisi_perabotan=label,
                **areas,
                **noise,
            )
        )
    data_dir = write_tables(tmp_path, staged_listings=rows)

    segments = dict(
        modelling.market_segments(spark, data_dir)
        .select("row_seq", "segment")
        .collect()
    )
    probabilities = dict(
        modelling.learn_missing_furnishing(spark, data_dir)
        .select("row_seq", "p_furnished")
        .collect()
    )
    assert {
        n: (segments[n], probabilities[n] > 0.5) for n in ground_truth
    } == ground_truth
    holdout = (
        modelling.train_price_model(spark, data_dir).where("cohort = 'curr'").toPandas()
    )
    assert (holdout.prediction / holdout.price - 1).abs().median() < 0.03


def test_chained_estimates_match_row_level_chained_regressions(spark):
    rng = numpy.random.default_rng(1)
    values = (
        rng.normal(size=(500, 1)) * [1, 2, -1] + rng.normal(size=(500, 3)) + [5, 0, 2]
    )
    missing = rng.random(values.shape) < 0.2
    rows = [
        (n, *row) for n, row in enumerate(numpy.where(missing, None, values).tolist())
    ]

    imputed = numpy.where(
        missing, numpy.nanmean(numpy.where(missing, numpy.nan, values), axis=0), values
    )
    for column in [0, 1, 2] * 100:
        design = numpy.column_stack(
            [numpy.delete(imputed, column, axis=1), numpy.ones(500)]
        )
        mask = missing[:, column]
        imputed[mask, column] = (
            design[mask]
            @ numpy.linalg.lstsq(design[~mask], imputed[~mask, column], rcond=None)[0]
        )

    df = create_constant_table(spark, rows, "n int, a double, b double, c double")
    actual = (
        with_chained_estimates(df, {"x": "a", "y": "b", "z": "c", "never": "NULL"})
        .orderBy("n")
        .toPandas()
    )
    assert actual[["x", "y", "z"]].to_numpy() == pytest.approx(imputed, abs=0.01)
    assert actual.never.isna().all()


@pytest.mark.parametrize(
    ("column", "plausible"), [("luas_bangunan", 1000), ("daya_listrik", 20_000)]
)
def test_chained_imputation_recovers_masked_values(
    spark, sample_dir, column, plausible
):
    staged_df = read_table(spark, sample_dir, "staged_listings")
    masked_df = staged_df.selectExpr(
        f"* EXCEPT ({column})", f"IF(row_seq % 5 = 0, NULL, {column}) AS {column}"
    )
    ground_truth = (
        stated(sample_dir, "parse_listing_measures")
        .set_index("row_seq")[column]
        .rename("truth")
        .dropna()
    )
    houses = (
        impute_with_chained_equations(masked_df)
        .toPandas()
        .join(ground_truth, on="row_seq", how="inner")
    )
    # Values above the plausible maximum are data entry errors, which imputation should not reproduce.
    masked = houses.query(f"row_seq % 5 == 0 and truth <= {plausible}")
    observed = houses.query("row_seq % 5 != 0")
    assert (observed[column] == observed.truth).all() and masked.imputed.str.contains(
        column
    ).all()
    r_squared = 1 - (masked[column] - masked.truth).pow(2).mean() / masked.truth.var()
    assert r_squared > 0.4
    if column == "daya_listrik":
        assert set(masked[column]) <= set(observed.truth)
    else:
        assert (masked[column] - masked.truth).abs().mean() < 0.5 * (
            observed.truth.median() - masked.truth
        ).abs().mean()


def test_approx_furnishing_medians_are_within_one_percent_rank_error(spark, data_dir):
    groups = (
        stated(data_dir, "scoped_houses")
        .groupby(["kecamatan", "furnishing"])
        .unit_price
    )
    actual = imputation.approx_furnishing_medians(spark, data_dir).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        unit_prices = groups.get_group(row[:2])
        values = sorted(unit_prices.dropna())
        assert (row.houses, row.priced, row.median_unit_price is None) == (
            len(unit_prices),
            len(values),
            not values,
        )
        if values:
            min_rank = max(1, math.floor(0.49 * row.priced))
            max_rank = min(row.priced, math.ceil(0.51 * row.priced) + 1)
            assert values[min_rank - 1] <= row.median_unit_price <= values[max_rank - 1]


def test_stored_sketches_estimate_distinct_ads_for_any_set_of_weeks(
    spark, data_dir, tmp_path
):
    staged = connect(data_dir).table("staged_listings").df()
    sightings = staged.dropna(subset="id_iklan").merge(stated(data_dir, "crawl_dates"))
    weeks = sightings.week_start.dt.date
    actual = sorted(
        history.approx_distinct_ads(spark, data_dir, str(tmp_path)).collect()
    )
    assert [row[:2] for row in actual] == sorted(weeks.value_counts().items())
    for row in actual:
        assert row.ads == pytest.approx(
            sightings.id_iklan[weeks == row.week_start].nunique(), rel=0.03
        )
        assert row.ads_to_date == pytest.approx(
            sightings.id_iklan[weeks <= row.week_start].nunique(), rel=0.03
        )

    sampled_weeks = [row.week_start for row in random.Random(1).sample(actual, 4)]
    sketches = spark.read.parquet(f"{tmp_path}/weekly_ad_sketches")
    estimate = estimate_distinct_ads(
        sketches.where(sketches.week_start.isin(sampled_weeks))
    )
    assert estimate == pytest.approx(
        sightings.id_iklan[weeks.isin(sampled_weeks)].nunique(), rel=0.03
    )


@pytest.mark.parametrize(
    ("job", "answers"),
    [
        (
            imputation.chained_imputation,
            [
                "luas_bangunan",
                "daya_listrik",
                "kamar_tidur",
                "kamar_mandi",
                "furnishing",
            ],
        ),
        (modelling.train_price_model, ["prediction"]),
        (modelling.learn_missing_furnishing, ["p_furnished"]),
        (modelling.market_segments, ["segment"]),
    ],
)
def test_outputs_are_not_null_for_edge_case_houses(spark, odd_dir, job, answers):
    actual = job(spark, odd_dir).toPandas()
    assert (
        len(actual) > 100
        and actual.row_seq.is_unique
        and actual[answers].notna().all(axis=None)
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (imputation.chained_imputation, []),
        (history.repeat_ad_price_index, []),
        (history.approx_distinct_ads, []),
        (modelling.train_price_model, []),
        (modelling.learn_missing_furnishing, []),
        (modelling.market_segments, []),
        (
            modelling.tune_price_model,
            [(depth, trees, 0, None, False) for depth in (3, 5) for trees in (20, 50)],
        ),
        (
            modelling.retrain_and_promote_model,
            [("stored", 0, None, True), ("retrained", 0, None, False)],
        ),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_dir, job, rows):
    assert job(spark, empty_dir).collect() == rows


def test_jobs_run_with_only_two_houses(spark, tmp_path):
    rows = [
        make_house(0, tipe_properti="Ruko"),
        make_house(1, batch_id=2, kamar_tidur="3"),
        make_house(2, batch_id=2),
    ]
    data_dir = write_tables(tmp_path, staged_listings=rows)
    assert sorted(
        modelling.market_segments(spark, data_dir)
        .select("row_seq", "segment")
        .collect()
    ) == [(1, 1), (2, 2)]
    assert [
        row.prediction for row in modelling.train_price_model(spark, data_dir).collect()
    ] == [None, None]
    assert [
        row.p_furnished
        for row in modelling.learn_missing_furnishing(spark, data_dir).collect()
    ] == [None, None]
    assert [
        row.kamar_tidur
        for row in imputation.chained_imputation(spark, data_dir).collect()
    ] == [3, 3]
    assert modelling.hedonic_price_regression(spark, data_dir).count() == 8


def test_models_fit_on_constant_features(spark, tmp_path):
    staged = [
        make_house(1, harga="500 Juta"),
        make_house(2, harga="500 Juta", kondisi_perabotan="Unfurnished", batch_id=2),
    ]
    scoring_log = [{"score_id": n, "cohort": "ref", "price": 500} for n in range(2)]
    data_dir = write_tables(
        tmp_path,
        staged_listings=staged,
        scored_cohorts=scoring_log,
        price_model_nodes=[],
    )
    assert [
        row.prediction for row in modelling.train_price_model(spark, data_dir).collect()
    ] == [500, 500]
    assert [
        row.p_furnished
        for row in modelling.learn_missing_furnishing(spark, data_dir).collect()
    ] == [0.5, 0.5]
    assert [
        row.segment for row in modelling.market_segments(spark, data_dir).collect()
    ] == [1, 1]
    report = modelling.retrain_and_promote_model(spark, data_dir)
    assert report.collect() == [
        ("stored", 0, None, True),
        ("retrained", 0, None, False),
    ]


def test_rare_power_class_can_be_imputed(spark):
    def make_sized_house(row_seq: int, area: int, power: str | None) -> dict:
        return make_house(
            row_seq,
            harga="Rp 900 Juta",
            luas_bangunan=str(area),
            luas_tanah=str(area),
            daya_listrik=power,
        )

    rows = [
        make_sized_house(n, area, f"{20 * area} Watt")
        for n, area in zip(range(999), itertools.cycle([45, 65, 110, 275]))
    ]
    rows += [
        make_sized_house(1000, 825, "16500 Watt"),
        make_sized_house(1001, 820, None),
        make_sized_house(1002, 900, "25000 Watt"),
    ]
    assert (
        impute_with_chained_equations(make_staging_df(spark, rows))
        .where("row_seq = 1001")
        .first()
        .daya_listrik
        == 16500
    )


def test_chained_estimates_warn_when_not_converged(spark):
    df = create_constant_table(
        spark, [(1, 2), (2, None), (None, 5), (4, 9), (3, 1)], "a double, b double"
    )
    with pytest.warns(RuntimeWarning, match="not settled"):
        with_chained_estimates(df, {"x": "a", "y": "b"}, max_sweeps=1)


def test_large_ensemble_scores_unless_it_exceeds_max_model_nodes(spark):
    nodes = [
        (
            128 * tree + slot,
            tree,
            slot,
            "luas_tanah" if slot < 64 else None,
            float(slot),
            None,
            True,
            float(slot),
        )
        for tree in range(100)
        for slot in range(1, 128)
    ]
    nodes = create_constant_table(
        spark, nodes, INPUT_TABLE_SCHEMAS["price_model_nodes"]
    )
    numeric_exprs = (f"id AS {name}" for name in MODEL_FEATURES[1:])
    houses = spark.range(0, 200, 100).selectExpr("'Aru' AS kecamatan", *numeric_exprs)
    assert sorted(
        row.prediction for row in StoredModel.from_nodes(nodes).score(houses).collect()
    ) == [6400, 12700]
    with pytest.raises(ValueError, match="max_model_nodes"):
        StoredModel.from_nodes(nodes, Rules(max_model_nodes=1000))


def predict_by_tree_traversal(
    trees: list[dict], houses: pandas.DataFrame
) -> numpy.ndarray:
    def traverse(tree: dict, slot: int):
        node = tree.get(slot)
        if node is None or node["feature"] is None:
            return node and node["leaf_value"] or 0.0
        values = (
            houses[node["feature"]]
            if node["feature"] in MODEL_FEATURES
            else pandas.Series(math.nan, houses.index)
        )
        if node["feature"] == "kecamatan":
            matches_split = values == node["category"]
        else:
            matches_split = values.astype(float) < (
                math.nan if node["threshold"] is None else node["threshold"]
            )
        go_left = numpy.where(values.isna(), bool(node["missing_left"]), matches_split)
        return numpy.where(
            go_left, traverse(tree, 2 * slot), traverse(tree, 2 * slot + 1)
        )

    return sum(traverse(tree, 1) for tree in trees)


def test_feature_effects_match_brute_force_shapley_values(spark, data_dir):
    connection, trees = connect(data_dir), {}
    for node in connection.table("price_model_nodes").to_arrow_table().to_pylist():
        trees.setdefault(node["tree_no"], {}).setdefault(node["slot"], node)
    background = (
        connection.sql("FROM scored_cohorts WHERE cohort = 'ref'")
        .to_arrow_table()
        .to_pandas()
    )
    houses = connection.sql(load_statements()["house_features"]).to_arrow_table()
    houses = houses.rename_columns({"Kecamatan": "kecamatan"}).to_pylist()
    actual = {
        row.row_seq: row
        for row in monitoring.explain_house_prices(spark, data_dir).collect()
    }
    assert actual.keys() == {house["row_seq"] for house in houses}
    assert all(
        sum(row[2:]) == pytest.approx(row.prediction, abs=1e-7)
        for row in actual.values()
    )

    subsets = [
        frozenset(subset)
        for size in range(6)
        for subset in itertools.combinations(MODEL_FEATURES, size)
    ]
    houses_with_nulls = [
        house for house in houses if None in map(house.get, MODEL_FEATURES)
    ]
    for house in [*random.Random(1).sample(houses, 4), *houses_with_nulls[:2]]:
        features = {
            name: math.nan if house[name] is None else house[name]
            for name in MODEL_FEATURES
        }
        samples = pandas.concat(
            background.assign(**{name: features[name] for name in subset})
            for subset in subsets
        )
        subset_means = dict(
            zip(
                subsets,
                predict_by_tree_traversal(list(trees.values()), samples)
                .reshape(len(subsets), -1)
                .mean(axis=1),
            )
        )
        shapley_values = dict.fromkeys(MODEL_FEATURES, 0.0)
        for order in itertools.permutations(MODEL_FEATURES):
            for i, name in enumerate(order):
                shapley_values[name] += (
                    subset_means[frozenset(order[: i + 1])]
                    - subset_means[frozenset(order[:i])]
                ) / 120
        assert actual[house["row_seq"]][2:] == pytest.approx(
            (subset_means[frozenset()], *shapley_values.values()), abs=1e-7
        )


def test_feature_effects_are_null_without_background_data(spark, empty_dir, tmp_path):
    data_dir = write_tables(
        tmp_path,
        staged_listings=[make_house(1)],
        scored_cohorts=[],
        price_model_nodes=[],
    )
    assert monitoring.explain_house_prices(spark, data_dir).collect() == [
        (1, 0.0, *[None] * 6)
    ]
    write_tables(tmp_path, scored_cohorts=[{"score_id": 1, "cohort": "ref"}])
    assert monitoring.explain_house_prices(spark, data_dir).collect() == [
        (1, *[0.0] * 7)
    ]
    assert monitoring.explain_house_prices(spark, empty_dir).count() == 0
