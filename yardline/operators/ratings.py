"""Team ratings and the yards-per-run forecast.

Opponent-adjusted ratings fit yards on each run as league mean + offense
effect + defense effect by least squares. Runs are first reduced to one row
per (offense, defense) pair with its run count and mean yards; weighted least
squares on those rows has exactly the same solution as on every run, so the
fit touches a few thousand rows however many plays there are. The fit itself
is Spark ML's normal-equation solver, which gathers a Gram matrix the size of
the number of team codes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardline.functions.metrics import flag_set, rounded_ratio, total
from yardline.operators.quality import implied_season


def _effects(spark, labels: list[str], coefficients: list[float], name: str) -> DataFrame:
    # One-hot encoding drops the last label, whose effect is the baseline 0.
    values = list(coefficients) + [0.0] * (len(labels) - len(coefficients))
    return spark.createDataFrame(list(zip(labels, values)), f"team string, {name} double")


def _unadjusted(pairs: DataFrame) -> DataFrame:
    """Ratings of 0 for the only offense and the only defense."""
    codes = pairs.select(F.explode(F.array_distinct(F.array("offense_team", "defense_team"))).alias("team"), "offense_team", "defense_team", "mean_yards")
    zero = lambda side: F.when(F.col("team") == F.col(side), 0.0)
    return codes.select(
        "team",
        zero("offense_team").alias("offense_rating"),
        zero("defense_team").alias("defense_rating"),
        F.when(F.col("team") == F.col("offense_team"), F.col("mean_yards")).alias("adjusted_ypr"),
    )


def opponent_adjusted_ypr(plays: DataFrame, season: int | None = None) -> DataFrame:
    """Offense and defense run ratings adjusted for opponents, and adjusted yards per run.

    Minimises the squared error of yards - (m + a(offense) + d(defense)) over
    runs with known yards and both codes, with the run-weighted sums of a and
    of d equal to 0. ``adjusted_ypr`` is m + a.
    """
    spark = plays.sparkSession
    runs = plays.where(
        flag_set("is_rush")
        & F.col("yards").isNotNull()
        & F.col("offense_team").isNotNull()
        & F.col("defense_team").isNotNull()
    )
    if season is not None:
        runs = runs.where(F.col("season_year") == F.lit(season))
    # Codes are indexed with a prefix, since feature names may not be empty text.
    pairs = runs.groupBy("offense_team", "defense_team").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("yards").alias("mean_yards")
    ).select(
        "offense_team", "defense_team", "n", "mean_yards",
        F.concat(F.lit("o:"), "offense_team").alias("o_key"),
        F.concat(F.lit("d:"), "defense_team").alias("d_key"),
    ).cache()
    codes = pairs.agg(F.count_distinct("o_key").alias("o"), F.count_distinct("d_key").alias("d")).first()
    if not codes["o"]:
        return spark.createDataFrame([], "team string, offense_rating double, defense_rating double, adjusted_ypr double")
    # A side with a single code has nothing to compare it with; its effect is 0.
    sides = [side for side in "od" if codes[side] > 1]
    if not sides:
        return _unadjusted(pairs)
    names = lambda suffix: [f"{side}_{suffix}" for side in sides]
    stages = [
        StringIndexer(inputCols=names("key"), outputCols=names("idx"), stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=names("idx"), outputCols=names("vec"), dropLast=True),
        VectorAssembler(inputCols=names("vec"), outputCol="features"),
        LinearRegression(
            labelCol="mean_yards", weightCol="n", featuresCol="features", fitIntercept=True,
            standardization=False, regParam=0.0, solver="normal", tol=1e-12, maxIter=1000,
        ),
    ]
    model = Pipeline(stages=stages).fit(pairs)
    found = dict(zip(sides, model.stages[0].labelsArray))
    labels = {side: found.get(side) or [pairs.first()[f"{side}_key"]] for side in "od"}
    o_labels, d_labels = ([label[2:] for label in labels[side]] for side in "od")
    fit = model.stages[-1]
    coef = fit.coefficients.toArray().tolist()
    n_o = max(len(o_labels) - 1, 0)
    offense = _effects(spark, o_labels, coef[:n_o], "a_raw")
    defense = _effects(spark, d_labels, coef[n_o:], "d_raw")

    # Move the baseline so that run-weighted effects sum to zero on each side.
    weighted = pairs.join(offense.withColumnRenamed("team", "offense_team"), "offense_team").join(
        defense.withColumnRenamed("team", "defense_team"), "defense_team"
    )
    centre = weighted.agg(
        (F.sum(F.col("n") * F.col("a_raw")) / F.sum("n")).alias("a_mean"),
        (F.sum(F.col("n") * F.col("d_raw")) / F.sum("n")).alias("d_mean"),
    ).first()
    a_mean, d_mean = F.lit(centre["a_mean"]), F.lit(centre["d_mean"])
    result = offense.join(defense, "team", "full_outer").select(
        "team",
        (F.col("a_raw") - a_mean).alias("offense_rating"),
        (F.col("d_raw") - d_mean).alias("defense_rating"),
        (F.lit(fit.intercept) + d_mean + F.col("a_raw")).alias("adjusted_ypr"),
    )
    pairs.unpersist()
    return result


def rush_yards_forecast(
    plays: DataFrame,
    team: str | None = None,
    half_life_days: float = 28.0,
    prior_runs: float = 20.0,
) -> DataFrame:
    """Expected yards on an offense's next run, from its latest season of runs.

    A run belongs to the season that its game date falls in. Runs with known
    yards are weighted by recency, halving every ``half_life_days`` before the
    team's last game day of the season. The weighted mean is shrunk toward the
    league mean of that season with the weight of ``prior_runs`` runs, so a
    team with few runs is pulled toward the league. Also returns the season's
    runs and its plain yards per run.

    Plays are scanned once and reduced to one row per offense and game day.
    """
    days = (
        plays.where(flag_set("is_rush") & F.col("game_date").isNotNull())
        .groupBy("offense_team", implied_season("game_date").alias("season_year"), "game_date")
        .agg(F.count(F.lit(1)).alias("runs"), F.count("yards").alias("known"), total("yards").alias("yards"))
    )
    league = Window.partitionBy("season_year")
    mean = F.sum("yards").over(league) / F.nullif(F.sum("known").over(league), F.lit(0))
    offense = Window.partitionBy("offense_team")
    season = Window.partitionBy("offense_team", "season_year")
    recent = (
        days.withColumn("league_mean", mean)
        .where(F.col("offense_team").isNotNull())
        .withColumn("latest", F.max("season_year").over(offense))
        .where("season_year = latest")
        .withColumn("age", F.datediff(F.max("game_date").over(season), "game_date"))
        .withColumn("weight", F.pow(F.lit(0.5), F.col("age") / F.lit(half_life_days)))
    )
    if team is not None:
        recent = recent.where(F.col("offense_team") == F.lit(team))
    sums = recent.groupBy("offense_team", "season_year").agg(
        F.sum("runs").alias("runs"),
        total("yards").alias("yards"),
        F.coalesce(F.sum(F.col("weight") * F.col("yards")), F.lit(0.0)).alias("weighted_yards"),
        F.sum(F.col("weight") * F.col("known")).alias("weighted_runs"),
        F.first("league_mean").alias("league_mean"),
    )
    forecast = (F.col("weighted_yards") + prior_runs * F.col("league_mean")) / (F.col("weighted_runs") + prior_runs)
    return sums.select(
        "offense_team",
        "season_year",
        "runs",
        rounded_ratio(F.col("yards"), F.col("runs")).alias("ypr"),
        F.round(forecast, 1).alias("forecast_ypr"),
    )


def play_call_forecast(plays: DataFrame, season: int | None = None, prior_plays: float = 100.0) -> DataFrame:
    """How likely an offense is to run, by its formation and opponent, for the calls of one season.

    Learns from all seasons before ``season`` (default: the latest) and returns
    one row per offense, defense and formation of that season, with its runs
    and passes, the runs among them, and the forecast. The forecast is the share
    of runs against this defense from this formation, drawn toward the
    formation's own share with the weight of ``prior_plays`` plays. A formation
    never seen before gets the share of all plays. No rows without an earlier
    season. NULL is an ordinary team and formation.

    Plays are scanned once for the latest season and once for the counts; all
    else works on one row per season, offense, defense and formation.
    """
    run = F.coalesce(flag_set("is_rush"), F.lit(False))
    passed = F.coalesce(flag_set("is_pass"), F.lit(False)) | F.coalesce(flag_set("is_sack"), F.lit(False))
    calls = plays.where(F.col("game_date").isNotNull() & (run != passed))
    if season is None:
        season = calls.agg(F.max(implied_season("game_date"))).first()[0]
    counts = calls.groupBy(
        implied_season("game_date").alias("season"), "offense_team", "defense_team", "formation"
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_if(run).alias("runs"))
    earlier = counts.where(F.col("season") < F.lit(season))
    seen_runs, seen_plays = earlier.agg(F.sum("runs"), F.sum("plays")).first()
    overall = F.lit(seen_runs / seen_plays if seen_plays else None).cast("double")

    def seen(*by: str) -> DataFrame:
        keys = [F.col(c).alias(f"seen_{c}") for c in by]
        return earlier.groupBy(*keys).agg(F.sum("plays").alias("seen_plays"), F.sum("runs").alias("seen_runs"))

    by_formation = seen("formation").select("seen_formation", (F.col("seen_runs") / F.col("seen_plays")).alias("usual"))
    against = seen("formation", "defense_team")
    same_formation = F.col("formation").eqNullSafe(F.col("seen_formation"))
    same_defense = F.col("defense_team").eqNullSafe(F.col("seen_defense_team"))
    usual = F.coalesce("usual", overall)
    known_runs, known_plays = (F.coalesce(c, F.lit(0)) for c in ("seen_runs", "seen_plays"))
    return (
        counts.where((F.col("season") == F.lit(season)) & F.lit(bool(seen_plays)))
        .join(by_formation, same_formation, "left")
        .drop("seen_formation")
        .join(against, same_formation & same_defense, "left")
        .select(
            "offense_team",
            "defense_team",
            "formation",
            "plays",
            "runs",
            ((known_runs + prior_plays * usual) / (known_plays + prior_plays)).alias("run_probability"),
        )
    )
