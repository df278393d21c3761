"""Outcome models fitted with Spark ML.

Both models describe a match side by the champions it fielded, as sparse
token counts (``CountVectorizer``), and fit a logistic regression with
L-BFGS, an iterative distributed optimiser.  Tokens carry the patch, so one
fit holds independent per-patch parameters; the intercept absorbs the
side advantage.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanestat.session import new_run_folder, work_dir

BLUE, RED = 100, 200


# Far more tokens than champions, roles and patches can form.
MAX_TOKENS = 1 << 22


class VocabularyFull(RuntimeError):
    """There are so many tokens that the rarest would be left out."""


def fit_tokens(sides: DataFrame, limit: int = MAX_TOKENS) -> CountVectorizerModel:
    """Number every token of ``sides``; none is dropped without an error."""
    fitted = CountVectorizer(inputCol="tokens", outputCol="features", minDF=1.0, vocabSize=limit).fit(sides)
    if len(fitted.vocabulary) == limit:
        raise VocabularyFull(f"{limit} or more different tokens")
    return fitted


def match_sides(valid: DataFrame) -> DataFrame:
    """One row per match with the tokens of both sides and whether the blue
    side (team 100) won.  Only matches with both sides present count; rows
    with a null champion contribute no token."""
    token = F.concat_ws("|", "patch", "champion_name")
    sign = F.when(F.col("team_id") == BLUE, F.lit("+")).otherwise(F.lit("-"))
    return (valid.filter(F.col("team_id").isin(BLUE, RED))
            .groupBy("match_id", "patch")
            .agg(F.collect_list(F.when(F.col("champion_name").isNotNull(),
                                       F.concat(sign, token))).alias("tokens"),
                 F.max(F.when(F.col("team_id") == BLUE, F.col("win").cast("int"))).alias("blue_win"),
                 F.count_distinct("team_id").alias("sides"))
            .filter((F.col("sides") == 2) & F.col("blue_win").isNotNull())
            .select("match_id", "patch", "tokens", F.col("blue_win").cast("double").alias("label")))


def champion_strength_ratings(valid: DataFrame, reg: float = 0.05,
                              max_iter: int = 50) -> DataFrame:
    """Per patch and champion: games, raw win rate, a fitted rating and the
    win chance the rating implies against an average opponent.

    The model is P(blue wins) = sigmoid(b + sum(blue ratings) - sum(red
    ratings)), fitted by L2-regularised logistic regression; a champion's
    rating is half the difference of its blue-side and red-side weights, so
    it is adjusted for the allies and opponents it met.
    """
    # Checkpointed once: the vocabulary pass and every optimiser iteration
    # read the match rows from the shared work folder, not from the raw zone.
    work_dir(valid.sparkSession)
    sides = match_sides(valid).checkpoint(eager=True)
    vectorizer = fit_tokens(sides)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                               elasticNetParam=0.0, maxIter=max_iter, standardization=False) \
        .fit(vectorizer.transform(sides))
    spark = valid.sparkSession
    vocab = vectorizer.vocabulary
    weights = model.coefficients.toArray().tolist()
    # The vocabulary is one token per (side, patch, champion): bounded by the
    # champion roster x patches, never by the number of matches.
    coef = spark.createDataFrame(list(zip(vocab, weights)), "token string, weight double")
    per_champion = (coef.select(F.substring("token", 1, 1).alias("side"),
                                F.substring("token", 2, 1 << 20).alias("key"), "weight")
                    .groupBy("key")
                    .agg(F.sum(F.when(F.col("side") == "+", F.col("weight"))).alias("blue"),
                         F.sum(F.when(F.col("side") == "-", F.col("weight"))).alias("red"))
                    .select(F.split_part("key", F.lit("|"), F.lit(1)).alias("patch"),
                            F.substring_index("key", "|", -1).alias("champion_name"),
                            ((F.coalesce("blue", F.lit(0.0)) - F.coalesce("red", F.lit(0.0))) / 2)
                            .alias("rating")))
    games = (valid.filter(F.col("champion_name").isNotNull())
             .groupBy("patch", "champion_name")
             .agg(F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins")))
    return (games.join(per_champion, ["patch", "champion_name"], "left")
            .select("patch", "champion_name", "games",
                    (F.col("wins") / F.col("games")).alias("win_rate"),
                    F.coalesce("rating", F.lit(0.0)).alias("rating"),
                    (1 / (1 + F.exp(-F.coalesce("rating", F.lit(0.0)))))
                    .alias("adjusted_win_rate")))


def team_compositions(valid: DataFrame) -> DataFrame:
    """One row per match side: own and opposing (patch, role, champion)
    tokens, and whether the side won."""
    token = F.concat_ws("|", "patch", "team_position", "champion_name")
    per_side = (valid.filter(F.col("team_id").isin(BLUE, RED) & F.col("champion_name").isNotNull())
                .groupBy("match_id", "patch", "team_id")
                .agg(F.collect_list(token).alias("own"),
                     F.max(F.col("win").cast("int")).alias("win")))
    other = per_side.select("match_id", F.col("team_id").alias("other_id"),
                            F.col("own").alias("opp"))
    return (per_side.join(other, "match_id")
            .filter(F.col("team_id") != F.col("other_id"))
            .select("match_id", "patch", "team_id",
                    F.concat(F.transform("own", lambda t: F.concat(F.lit("own:"), t)),
                             F.transform("opp", lambda t: F.concat(F.lit("opp:"), t)))
                    .alias("tokens"),
                    F.col("win").cast("double").alias("label")))


def win_prediction_model(valid: DataFrame, holdout_share: float = 0.2, reg: float = 0.1,
                         max_iter: int = 50) -> DataFrame:
    """Chance that a side wins from its five champions and roles on a patch.

    Matches are split by a hash of the match id (stable under
    repartitioning) into a training part and a held-out part; the model is
    fitted on the first and every side is scored.  Returns one row per
    match side with its label, predicted probability and split.
    """
    work_dir(valid.sparkSession)
    sides = team_compositions(valid).checkpoint(eager=True)
    bucket = F.pmod(F.xxhash64("match_id"), F.lit(1000)) / 1000.0
    sides = sides.withColumn("split", F.when(bucket < holdout_share, F.lit("holdout"))
                             .otherwise(F.lit("train")))
    train = sides.filter(F.col("split") == "train")
    vectorizer = fit_tokens(train)
    fitted = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                                maxIter=max_iter).fit(vectorizer.transform(train))
    # A fitted model holds the session in its training summary and can't be sent to
    # tasks once the session has observed metrics; a stored model has no summary.
    stored = new_run_folder(valid.sparkSession, "win_prediction_model")
    fitted.save(stored)
    model = LogisticRegressionModel.load(stored)
    scored = model.transform(vectorizer.transform(sides))
    return scored.select("match_id", "team_id", "patch", "split", F.col("label").alias("win"),
                         vector_to_array("probability")[1].alias("win_probability"))
