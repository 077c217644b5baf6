"""Test that models beat simple baselines on holdout data, avoid leakage and are deterministic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dwelltrace.definitions import load_query_sql
from dwelltrace.functions.epoch import HOUR_MS, WEEK_MS
from dwelltrace.models import queries
from dwelltrace.models.behaviour import compute_anomaly_scores, cluster_sessions
from dwelltrace.models.classifiers import predict_bot_scores, predict_purchase_scores
from dwelltrace.models.embeddings import embed_activities, with_related_activity
from dwelltrace.models.forecast import forecast_arrivals
from dwelltrace.models.next_activity import predict_next_activities
from dwelltrace.models.queries import HOLDOUT_START_MS
from dwelltrace.models.recommendations import recommend_activities
from dwelltrace.sources import dataset
from tests.support import (
    Event,
    connect_duckdb,
    create_event_df,
    rows_of,
    script,
    read_stored_events,
    events_from_paths,
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def events(data_dir) -> pd.DataFrame:
    return pd.read_parquet(dataset.table_path(data_dir, "activity_events"))


def _roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    assert min(labels.sum(), (~labels).sum()) >= 200
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_next_activity_matches_or_beats_most_frequent_successor_baseline(
    spark, data_dir
):
    transitions = connect_duckdb(data_dir).sql(load_query_sql("linked_segments")).df()
    transitions = transitions.dropna(subset="next_activity")
    is_training = (
        transitions.groupby("session_id").start_ms.transform("min") < HOLDOUT_START_MS
    )
    baseline = (
        transitions[is_training]
        .groupby("activity_type")
        .next_activity.agg(lambda s: s.mode()[0])
    )
    holdout = transitions[~is_training]

    predictions = queries.next_activity_model(spark, data_dir).toPandas()
    joined = holdout.merge(
        predictions, on=["session_id", "segment_no", "activity_type"]
    )
    assert len(joined) == len(holdout) == len(predictions)
    assert (joined.actual_next == joined.next_activity).all()
    assert (joined.predicted_next != joined.activity_type).all()
    accuracy = (joined.predicted_next == joined.actual_next).mean()
    assert accuracy >= (joined.activity_type.map(baseline) == joined.actual_next).mean()
    assert joined.probability.mean() == pytest.approx(accuracy, abs=0.03)


def test_next_activity_uses_context_without_holdout_leakage(spark):
    training_events = events_from_paths({"one": "axb" * 80, "two": "cxd" * 70})
    holdout_events = script(
        "c@9000 x@9001 new@9002 end@9003 new@9004", "held out", first_seq=999
    )
    predictions_df = predict_next_activities(
        create_event_df(spark, training_events + holdout_events), 9_000
    )
    assert rows_of(predictions_df, "segment_no", "predicted_next") == [
        (1, "x"),
        (2, "d"),
        (3, "end"),
        (4, "view"),
    ]


def test_purchase_scores_meet_auc_threshold(spark, data_dir):
    scored = queries.purchase_propensity(spark, data_dir).toPandas()
    assert scored.score.between(0, 1).all()
    assert _roc_auc(scored.purchased, scored.score) >= 0.72


def test_purchase_scores_use_only_first_events_of_holdout_sessions(spark, awkward_dir):
    sessions = defaultdict(list)
    for event in sorted(
        read_stored_events(awkward_dir), key=lambda event: (event.ts_ms, event.seq)
    ):
        sessions[event.session_id].append(event)
    holdout_ids = {
        key
        for key, session_events in sessions.items()
        if session_events[0].ts_ms >= HOLDOUT_START_MS
    }
    paths = {
        key: [event.activity_type for event in sessions[key]]
        for key in sorted(holdout_ids)
    }
    scored_df = queries.purchase_propensity(spark, awkward_dir)
    assert rows_of(scored_df, "session_id", "purchased") == [
        (key, "purchase" in path)
        for key, path in paths.items()
        if len(path) >= 5 and "purchase" not in path[:5]
    ]

    truncated_events = [
        e
        for key, session_events in sessions.items()
        for e in (session_events[:5] if key in holdout_ids else session_events)
    ]
    rescored_df = predict_purchase_scores(
        create_event_df(spark, truncated_events), HOLDOUT_START_MS
    )
    assert rows_of(rescored_df, "session_id", "score") == rows_of(
        scored_df, "session_id", "score"
    )


def test_bot_scores_meet_auc_threshold_on_holdout(spark, data_dir, events):
    scored = queries.bot_session_classifier(spark, data_dir).toPandas()
    assert sorted(scored.session_id) == sorted(events.session_id.unique())
    assert (scored.is_bot.isna() == (scored.data_split == "unlabelled")).all()
    holdout = scored[scored.data_split == "test"]
    assert _roc_auc(holdout.is_bot, holdout.bot_score) >= 0.85


def test_bot_scores_ignore_holdout_labels_and_handle_empty_labels(spark, awkward_dir):
    events_df = dataset.events(spark, awkward_dir)
    labels_df = dataset.session_labels(spark, awkward_dir)
    scored_df = predict_bot_scores(events_df, labels_df, HOLDOUT_START_MS)
    training_labels_df = scored_df.where("data_split = 'train'").select(
        *labels_df.columns
    )
    rescored_df = predict_bot_scores(
        events_df.repartition(5), training_labels_df, HOLDOUT_START_MS
    )
    columns = ("session_id", "bot_score")
    assert rows_of(rescored_df, *columns) == rows_of(scored_df, *columns)
    assert set(
        rows_of(predict_bot_scores(events_df, labels_df.limit(0), 0), "bot_score")
    ) == {(0.5,)}


def test_clusters_explain_at_least_half_of_variance(spark, data_dir, events):
    top_activities = events.activity_type.value_counts().index[:10]
    features = pd.DataFrame(
        {name: events.activity_type == name for name in top_activities}
    )
    features = features.groupby(events.session_id).mean()
    clusters = (
        queries.session_clusters(spark, data_dir).toPandas().set_index("session_id")
    )
    clusters = clusters.loc[features.index]

    centroids = features.groupby(clusters.cluster_no).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == list(range(6))
    assert np.allclose(
        clusters.distance, distances[np.arange(len(features)), clusters.cluster_no]
    )
    assert (distances.argmin(axis=1) == clusters.cluster_no).mean() >= 0.95
    assert (clusters.distance**2).sum() <= 0.5 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


def test_clusters_are_independent_of_partitioning(spark, awkward_dir):
    events_df = dataset.events(spark, awkward_dir)
    assert rows_of(cluster_sessions(events_df)) == rows_of(
        cluster_sessions(events_df.repartition(5))
    )


def test_injected_anomalies_rank_highest(spark):
    rng, events = random.Random(10), []
    normal_profile = {
        "path": "abcd" * 3,
        "pause": lambda: int(rng.lognormvariate(8, 1)) + 1,
    }
    sessions = {
        f"s{n}": normal_profile | {"path": "abcd" * rng.randint(2, 5)}
        for n in range(300)
    }
    sessions["backwards"] = normal_profile | {"path": "dcba" * 3}
    sessions["metronome"] = normal_profile | {"pause": lambda: 3_000}
    sessions["endless"] = normal_profile | {"path": "abcd" * 500}
    for session_id, profile in sessions.items():
        ts_ms = 0
        for activity in profile["path"]:
            ts_ms += profile["pause"]()
            events.append(Event(len(events), session_id, None, activity, ts_ms))
    top_anomalies_df = compute_anomaly_scores(create_event_df(spark, events)).where(
        "rank_no <= 3"
    )
    traits = dict(rows_of(top_anomalies_df, "session_id", "main_trait"))
    assert traits == {"backwards": "path", "metronome": "rhythm", "endless": "size"}


def test_top_anomalies_are_mostly_bots(spark, data_dir):
    scores_df = queries.session_anomaly_scores(spark, data_dir)
    labelled = scores_df.join(
        dataset.session_labels(spark, data_dir), "session_id"
    ).toPandas()
    assert labelled.is_bot.mean() < 0.2
    assert labelled.nsmallest(200, "rank_no").is_bot.mean() > 0.5


def test_forecast_halves_constant_baseline_error_without_leakage(
    spark, data_dir, events
):
    hour_offsets = (
        events.groupby("session_id").received_ms.min() - HOLDOUT_START_MS
    ) // HOUR_MS
    actual = hour_offsets.value_counts().reindex(range(168), fill_value=0)
    baseline = hour_offsets.between(-504, -1).sum() / 504
    forecast = queries.traffic_forecast(spark, data_dir).orderBy("hour_ms").toPandas()
    assert forecast.actual_sessions.tolist() == actual.tolist()
    error = (forecast.forecast_sessions - actual).abs().median()
    assert error <= (baseline - actual).abs().median() / 2

    training_df = dataset.events(spark, data_dir).where(
        F.col("received_ms") < HOLDOUT_START_MS
    )
    training_only_forecast = (
        forecast_arrivals(training_df, HOLDOUT_START_MS).orderBy("hour_ms").toPandas()
    )
    assert (
        training_only_forecast.forecast_sessions.tolist()
        == forecast.forecast_sessions.tolist()
    )


def test_recommendations_double_hit_rate_of_popularity_baseline(
    spark, data_dir, events
):
    interactions = events[events.activity_type.str.startswith("widget_")].dropna(
        subset="user_id"
    )
    train_items = (
        interactions[interactions.ts_ms < HOLDOUT_START_MS]
        .groupby("user_id")
        .activity_type.agg(set)
    )
    holdout_items = (
        interactions[interactions.ts_ms >= HOLDOUT_START_MS]
        .groupby("user_id")
        .activity_type.agg(set)
    )
    user_counts = Counter(
        activity for activities in train_items for activity in activities
    )
    by_popularity = sorted(
        user_counts, key=lambda activity: (-user_counts[activity], activity)
    )

    recommendations = (
        queries.activity_recommendations(spark, data_dir).orderBy("rank_no").toPandas()
    )
    assert set(recommendations.user_id) == set(train_items.index)
    hits = baseline_hits = 0
    for user_id, user_recs in recommendations.groupby("user_id"):
        assert (
            len(set(user_recs.activity_type) - train_items[user_id])
            == len(user_recs)
            == 5
        )
        assert user_recs.score.is_monotonic_decreasing
        relevant_items = holdout_items.get(user_id, set())
        hits += not relevant_items.isdisjoint(user_recs.activity_type)
        baseline_hits += not relevant_items.isdisjoint(
            [a for a in by_popularity if a not in train_items[user_id]][:5]
        )
    assert hits >= 2 * baseline_hits > 0


def test_recommends_remaining_activities_when_few_are_unseen(spark):
    history_by_user = {"all": "abcdefg", "most": "abcde", "": "g", None: "z"}
    events = [
        Event(0, "s", user, activity, 0)
        for user, history in history_by_user.items()
        for activity in history
    ]
    recommendations_df = recommend_activities(create_event_df(spark, events))
    actual = rows_of(recommendations_df, "user_id", "activity_type")
    assert actual == [
        *(("", activity) for activity in "abcde"),
        ("most", "f"),
        ("most", "g"),
    ]


def test_injected_misspellings_map_to_original_activity(spark, data_root):
    # Synthetic misspellings for this test.
    typos = {"checkout": "chekout", "search": "serch", "play": "paly"}
    typo_map = F.create_map(*(F.lit(text) for pair in typos.items() for text in pair))
    misspelt = F.when(
        F.pmod(F.xxhash64("session_id"), F.lit(8)) == 0,
        typo_map[F.col("activity_type")],
    )
    events_df = dataset.events(spark, str(data_root / "sf0.01"))
    events_df = events_df.withColumn(
        "activity_type", F.coalesce(misspelt, "activity_type")
    )
    by_activity = {
        row[0]: row
        for row in with_related_activity(embed_activities(events_df)).collect()
    }
    assert {
        by_activity[typo].related_activity: typo for typo in typos.values()
    } == typos
    assert by_activity["chekout"].edit_distance == 1
    assert {by_activity[typo].misspelling_of: typo for typo in typos.values()} == typos
    assert by_activity["END"].misspelling_of == "end"
    assert not any(
        row.misspelling_of
        for name, row in by_activity.items()
        if name.startswith("widget")
    )
    assert np.linalg.norm(by_activity["view"].embedding) == pytest.approx(1, abs=1e-4)


def test_rare_activities_with_same_context_are_mutual_nearest_neighbours(spark):
    paths = {"busy": [f"name{n * n % 1_999}" for n in range(20_000)]}
    paths |= {name: ["before", name, "after"] for name in ("rare", "scarce")}
    related = with_related_activity(
        embed_activities(create_event_df(spark, events_from_paths(paths)))
    )
    related = dict(rows_of(related, "activity_type", "related_activity"))
    assert (related["rare"], related["scarce"]) == ("scarce", "rare")
    assert None not in related.values()


def test_forecast_uses_history_of_any_age(spark):
    ts_ms = HOLDOUT_START_MS - 10 * WEEK_MS + 3 * HOUR_MS
    events = [Event(n, f"s{n}", None, "view", ts_ms, ts_ms) for n in range(5)]
    forecast_df = forecast_arrivals(
        create_event_df(spark, events), HOLDOUT_START_MS, days=1
    )
    nonzero_hours = rows_of(forecast_df.where("forecast_sessions > 0"))
    assert nonzero_hours == [(HOLDOUT_START_MS + 3 * HOUR_MS, 0, 5.0)]


def test_bot_classifier_uses_rare_activities_as_features(spark):
    common_activities = [f"common{n}" for n in range(20)] * 2
    paths = {
        f"s{n}": [*common_activities, "probe" if n % 2 else "help"] for n in range(200)
    }
    labels_df = spark.range(200).selectExpr(
        "'s' || id AS session_id", "id % 2 = 1 AS is_bot"
    )
    scored_df = predict_bot_scores(
        create_event_df(spark, events_from_paths(paths)), labels_df, HOLDOUT_START_MS
    )
    assert scored_df.where("predicted_bot != is_bot").isEmpty()


def test_spelling_correction_fixes_most_invalid_names_and_preserves_valid_ones(
    spark, data_dir
):
    corrected = queries.respell_office_events(spark, data_dir).toPandas()
    source = pd.read_parquet(dataset.table_path(data_dir, "office_events"))
    assert sorted(zip(corrected.seq, corrected.typed_as)) == sorted(
        zip(source.seq, source.activity_type)
    )

    # A valid name matches `area.verb_noun`, and each of its tokens occurs in many combinations.
    pattern = r"\A([a-z]+)\.([a-z]+)_([a-z]+)\Z"
    candidates = corrected[
        corrected.typed_as.str.len().ge(12)
        & ~corrected.typed_as.str.startswith("board")
    ]
    tokens = candidates.typed_as.str.extract(pattern)
    frequent_tokens = {
        c: set(tokens[c].value_counts().loc[lambda counts: counts >= 800].index)
        for c in tokens
    }
    was_valid = tokens.isin(frequent_tokens).all(axis=1)
    is_valid = (
        candidates.activity_type.str.extract(pattern).isin(frequent_tokens).all(axis=1)
    )
    assert (candidates.activity_type == candidates.typed_as)[was_valid].all()
    assert is_valid[~was_valid].mean() >= 0.7
