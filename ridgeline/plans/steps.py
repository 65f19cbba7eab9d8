"""Step-log jobs over a folder of tables: deduplication, checks, episode reports,
transitions, replay memory, and scoring with the stored Q-network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.arrays import first_argmax
from ridgeline.functions.keyed import keyed_uniform
from ridgeline.operators import experience as ex
from ridgeline.operators.network import CART_Q, score_columns
from ridgeline.sources.checkpoints import load_weights
from ridgeline.sources.tables import read_table, write_table


def _steps(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "env_steps")


def dedup_env_steps(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The step log with every redelivered copy removed, one row per step_id, written as the table
    ``steps``."""
    return write_table(ex.dedup_steps(_steps(spark, folder)), "steps", out)


def validate_env_steps(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Steps the Q-learning jobs cannot use or should distrust, one row per problem found, written as
    the table ``step_quarantine``."""
    return write_table(ex.validate_steps(_steps(spark, folder), read_table(spark, folder, "envs")), "step_quarantine", out)


def episode_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Per episode: rows, distinct steps, t range, lost steps and whether it finished."""
    return ex.episode_integrity(_steps(spark, folder))


def late_step_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per environment: how many steps arrived more than an hour after they were taken, and the
    largest delay."""
    return ex.late_step_report(_steps(spark, folder))


def episode_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Finished episodes with their score (the t of the earliest done step), steps logged and end
    time."""
    return ex.episode_scores(_steps(spark, folder))


def epsilon_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration rate in force during each episode under the decay-after-replay schedule."""
    return ex.epsilon_schedule(_steps(spark, folder)).drop("end")


def episode_report(spark: SparkSession, folder: str) -> DataFrame:
    """Finished episodes with their index, score, exploration rate and whether weights are saved
    after them."""
    return ex.episode_report(_steps(spark, folder))


def env_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per environment: steps, episodes, finished episodes, mean and best score, and registration."""
    return ex.env_summary(_steps(spark, folder), read_table(spark, folder, "envs"))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finished-episode scores per environment."""
    return ex.approx_score_quantiles(_steps(spark, folder))


def approx_daily_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: exact distinct steps and approximate distinct environments and episodes."""
    return ex.approx_daily_distinct(_steps(spark, folder))


def build_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Transitions (state, action, reward, next state, done) built from the distinct steps, terminal
    reward -10."""
    return ex.transitions(_steps(spark, folder))


def replay_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each environment's newest 2,000 transitions, its replay memory."""
    return ex.replay_window(ex.transitions(_steps(spark, folder)))


def replay_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """A repeatable draw of 32 distinct transitions from every replay memory holding more than 32."""
    memory = ex.replay_window(ex.transitions(_steps(spark, folder)))
    return ex.replay_sample(memory, ex.REPLAY_BATCH, seed)


def _q_weights(spark: SparkSession, folder: str, round: int | None = None):
    return load_weights(read_table(spark, folder, "model_checkpoints"), "cart_q", round)[1]


def epsilon_greedy(spark: SparkSession, folder: str, epsilon: float = 0.0, seed: int = 0) -> DataFrame:
    """Action per logged state under the stored Q-network: uniformly random with
    probability epsilon, else the first best action."""
    weights = _q_weights(spark, folder)
    states = ex.dedup_steps(_steps(spark, folder)).where(F.size("state") == ex.STATE_WIDTH)
    scored = score_columns(states, [("state", "q")], weights, CART_Q, ["step_id"])
    explore = (keyed_uniform("explore", seed, "step_id") <= F.lit(epsilon)) & F.lit(epsilon > 0)
    random_action = F.floor(keyed_uniform("action", seed, "step_id") * ex.ACTIONS).cast("int")
    greedy = first_argmax("q")
    return scored.select("step_id", "q", greedy.alias("greedy"), explore.alias("explore"),
                         F.when(explore, random_action).otherwise(greedy).alias("action"))


def td_targets_of(trans: DataFrame, weights, gamma: float = ex.GAMMA) -> DataFrame:
    """Targets for transitions: Q(state) with the taken action's entry replaced by
    the reward, plus ``gamma`` times the best next value unless done. An action that the
    network has no output for changes no entry and has no error."""
    scored = score_columns(trans, [("state", "q"), ("next_state", "q_next")], weights, CART_Q,
                           ["step_id", "action", "reward", "done"])
    new_value = F.when(F.col("done"), F.col("reward")).otherwise(
        F.col("reward") + F.lit(gamma) * F.array_max("q_next"))
    target = F.transform("q", lambda v, i: F.when(i == F.col("action"), new_value).otherwise(v))
    out = scored.select("step_id", "q", "action", target.alias("target"))
    return out.select("step_id", "q", "target",
                      (F.get("target", F.col("action")) - F.get("q", F.col("action"))).alias("td_error"))


def td_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Q-learning targets and TD errors of all transitions under the stored Q-network."""
    weights = _q_weights(spark, folder)
    return td_targets_of(ex.transitions(_steps(spark, folder)), weights)


def _scored_states(spark: SparkSession, folder: str) -> DataFrame:
    weights = _q_weights(spark, folder)
    states = ex.dedup_steps(_steps(spark, folder)).where(F.size("state") == ex.STATE_WIDTH)
    return score_columns(states, [("state", "q")], weights, CART_Q, ["step_id", "env_id", "action"])


def greedy_policy_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per environment: logged steps with a usable state and action, how many took
    the stored Q-network's first best action, and that share -- how far the logging
    policy is from the learned greedy policy."""
    scored = _scored_states(spark, folder).where(F.col("action").isNotNull())
    agree = F.col("action") == first_argmax("q")
    return scored.groupBy("env_id").agg(F.count(F.lit(1)).alias("steps"), F.count_if(agree).alias("greedy_steps")) \
        .withColumn("share", F.col("greedy_steps") / F.col("steps"))


def q_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per environment and action: count, mean, sample standard deviation, minimum
    and maximum of the stored Q-network's values over the logged states."""
    scored = _scored_states(spark, folder)
    cells = scored.select("env_id", F.posexplode("q").alias("action", "value"))
    return cells.groupBy("env_id", F.col("action").cast("int").alias("action")).agg(
        F.count(F.lit(1)).alias("states"), F.avg("value").alias("mean_q"), F.stddev_samp("value").alias("stddev_q"),
        F.min("value").alias("min_q"), F.max("value").alias("max_q"))
