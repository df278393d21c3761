import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lanestat.operators.models import VocabularyFull, champion_strength_ratings, fit_tokens, win_prediction_model

VALID = ("match_id string, patch string, team_id bigint, team_position string, "
         "champion_name string, win boolean")
ROLES = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]


def synthetic(spark, n=400):
    """Made-up matches: whichever side fields 'Strong' wins; others rotate."""
    rows = []
    for m in range(n):
        strong_side = 100 if m % 2 == 0 else 200
        for side in (100, 200):
            for k, role in enumerate(ROLES):
                champ = "Strong" if (side == strong_side and role == "TOP") else \
                    f"c{(m * 7 + k * 3 + side) % 23}"
                rows.append((f"m{m}", "31.2", side, role, champ, side == strong_side))
    return spark.createDataFrame(rows, VALID)


def test_ratings_rank_the_decisive_champion_first(spark):
    ratings = champion_strength_ratings(synthetic(spark)).orderBy("rating", ascending=False)
    top = ratings.first()
    assert top.champion_name == "Strong" and top.rating > 0
    assert 0.5 < top.adjusted_win_rate <= 1.0


def test_win_prediction_holds_up_on_held_out_matches(spark):
    scored = win_prediction_model(synthetic(spark))
    held = scored.filter("split = 'holdout'").collect()
    assert held, "the split keeps some matches out of training"
    correct = sum((r.win_probability > 0.5) == (r.win == 1.0) for r in held)
    assert correct / len(held) > 0.9
    assert all(0.0 <= r.win_probability <= 1.0 for r in held)


def test_no_token_is_dropped_silently(spark):
    sides = spark.createDataFrame([(["a", "b"],), (["a", "c"],)], "tokens array<string>")
    assert sorted(fit_tokens(sides, 4).vocabulary) == ["a", "b", "c"]
    with pytest.raises(VocabularyFull):
        fit_tokens(sides, 2)


def test_scoring_works_after_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    assert win_prediction_model(synthetic(spark, 60)).count() == 120
