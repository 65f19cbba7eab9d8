"""Logged control steps: deduplication, episodes, schedules, transitions and replay.

The input is a step log written by any number of environments: one row per step an
agent took, ``(step_id, env_id, episode_id, t, ts, logged_at, state, action, reward,
done, info)``, delivered with copies, late rows and gaps. Rows sharing a step_id
are copies of one step.

Order-dependent logic from a single-agent loop is expressed so that no
environment lands whole in one task, even one holding a third of the log: the
next state is a window over an episode (bounded by its step limit); the replay
memory is a two-phase newest-n over (environment, salt) groups; the exploration
schedule numbers an environment's episodes with a distributed ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.keyed import keyed_uniform
from ridgeline.operators import sampling

STATE_WIDTH = 4
ACTIONS = 2
TERMINAL_REWARD = -10.0
GAMMA = 0.95
MEMORY = 2000
REPLAY_BATCH = 32
EPSILON_DECAY = 0.995
EPSILON_MIN = 0.01
CHECKPOINT_EVERY = 50


def dedup_steps(steps: DataFrame) -> DataFrame:
    """One row per step_id; copies are equal, so whichever is kept is the same."""
    return steps.dropDuplicates(["step_id"])


def episodes(steps: DataFrame) -> DataFrame:
    """One row per episode of the distinct steps: env_id, first_ts, steps, and the
    earliest done step (score = its t, ended_at = its ts), null when unfinished."""
    first_done = F.min(F.when(F.col("done"), F.struct(F.col("t").alias("t"), F.col("ts").alias("ts"))))
    return steps.groupBy("episode_id").agg(
        F.min("env_id").alias("env_id"),
        F.min("ts").alias("first_ts"),
        F.count(F.lit(1)).alias("steps"),
        first_done.alias("end"))


def episode_scores(steps: DataFrame) -> DataFrame:
    """Finished episodes with score (t of the earliest done step), steps logged and
    the time of that step."""
    eps = episodes(dedup_steps(steps)).where(F.col("end").isNotNull())
    return eps.select("env_id", "episode_id", F.col("end.t").alias("score"),
                      F.col("steps").alias("steps_logged"), F.col("end.ts").alias("ended_at"))


def epsilon_schedule(steps: DataFrame, batch: int = REPLAY_BATCH, decay: float = EPSILON_DECAY,
                     floor: float = EPSILON_MIN) -> DataFrame:
    """Epsilon in force during each episode: start at 1 and multiply by ``decay``
    after each replay while above ``floor``; a replay follows an episode once the
    environment's steps so far exceed ``batch``.

    Episodes of an environment are numbered by first ts, ties by episode_id, with a
    distributed ranking, so a busy environment is not sent to one task. Since the
    running step count only grows, replays start at the first episode whose count
    exceeds ``batch`` -- always among the first ``batch + 1`` episodes -- and every
    later episode replays too, so the earlier replays of episode i are
    ``max(0, i - first)``. The decay stops after the first k replays with
    decay^k not above the floor.
    """
    cap = 0
    while decay ** cap > floor:
        cap += 1
    eps = episodes(dedup_steps(steps))
    numbered = sampling.grouped_positions(eps, ["env_id"], ["first_ts", "episode_id"], "episode_index")
    # Only the first batch + 1 episodes of each environment can start the replays.
    head = numbered.where(F.col("episode_index") <= batch)
    running = F.sum("steps").over(Window.partitionBy("env_id").orderBy("episode_index"))
    first = head.withColumn("_cum", running).where(F.col("_cum") > batch) \
        .groupBy("env_id").agg(F.min("episode_index").alias("_first"))
    out = numbered.join(first, "env_id", "left").withColumn(
        "earlier_replays", F.coalesce(F.greatest(F.col("episode_index") - F.col("_first"), F.lit(0)),
                                      F.lit(0)).cast("int"))
    return out.select("env_id", "episode_id", "end", F.col("episode_index").cast("int").alias("episode_index"),
                      "earlier_replays",
                      F.pow(F.lit(decay), F.least(F.col("earlier_replays"), F.lit(cap))).alias("epsilon"))


def episode_report(steps: DataFrame, every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Finished episodes with their index, score, epsilon in force and whether
    weights are saved after them (index divisible by ``every``)."""
    sched = epsilon_schedule(steps).where(F.col("end").isNotNull())
    return sched.select("env_id", "episode_id", "episode_index", F.col("end.t").alias("score"),
                        "epsilon", ((F.col("episode_index") % every) == 0).alias("checkpoint"))


def env_summary(steps: DataFrame, envs: DataFrame) -> DataFrame:
    """Per environment of the log: distinct steps, episodes, finished episodes, mean
    and best score, and whether (and as what kind) it is registered."""
    eps = episodes(dedup_steps(steps))
    per_env = eps.groupBy("env_id").agg(
        F.sum("steps").alias("steps"),
        F.count(F.lit(1)).alias("episodes"),
        F.count("end").alias("finished"),
        F.avg("end.t").alias("mean_score"),
        F.max("end.t").alias("max_score"))
    reg = envs.select("env_id", "kind", F.lit(True).alias("registered"))
    return per_env.join(reg, "env_id", "left").select(
        "env_id", F.col("steps").cast("bigint").alias("steps"), "episodes", "finished",
        "mean_score", "max_score", F.coalesce("registered", F.lit(False)).alias("registered"), "kind")


def episode_integrity(steps: DataFrame) -> DataFrame:
    """Per episode: rows (copies included), distinct steps, t range, steps lost below
    the last t, and whether a done step exists."""
    per_step = steps.groupBy("episode_id", "step_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("env_id").alias("env_id"),
        F.min("t").alias("t"), F.max(F.col("done").cast("int")).alias("done"))
    return per_step.groupBy("episode_id").agg(
        F.min("env_id").alias("env_id"),
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("steps"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.count_distinct("t").alias("distinct_t"),
        (F.max("done") > 0).alias("finished")).select(
        "episode_id", "env_id", "rows", "steps", "first_t", "last_t",
        (F.col("last_t") + 1 - F.col("distinct_t")).cast("int").alias("missing"), "finished")


def delay_seconds(ts: str = "ts", logged_at: str = "logged_at") -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {ts}, {logged_at})") / F.lit(1e6)


def late_step_report(steps: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Arrival delay per environment: steps, late steps (over an hour), their share,
    the largest delay, and steps logged before they were taken."""
    per_step = steps.groupBy("step_id").agg(
        F.min("env_id").alias("env_id"), F.min("ts").alias("ts"), F.min("logged_at").alias("logged_at"))
    d = delay_seconds()
    return per_step.groupBy("env_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(d > late_after_s).alias("late"),
        F.max(d).alias("max_delay_s"),
        F.count_if(d < 0).alias("early")).select(
        "env_id", "steps", "late", (F.col("late") / F.col("steps")).alias("late_share"),
        "max_delay_s", "early")


def approx_score_quantiles(steps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finished-episode scores per
    environment; the rank error is at most n / accuracy."""
    scores = episode_scores(steps)
    return scores.groupBy("env_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy).alias("q")).select(
        "env_id", "episodes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_daily_distinct(steps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar day of ts: exact distinct steps, approximate distinct
    environments and episodes (HyperLogLog++, relative standard deviation ``rsd``)."""
    uniq = dedup_steps(steps.select("step_id", "env_id", "episode_id", "ts"))
    return uniq.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.approx_count_distinct("env_id", rsd).alias("envs"),
        F.approx_count_distinct("episode_id", rsd).alias("episodes"))


def validate_steps(steps: DataFrame, envs: DataFrame) -> DataFrame:
    """One row per (step_id, problem) with the number of rows carrying the step_id.

    Problems: no_state, state_width, no_action, bad_action, unregistered_env,
    repeated_t (another distinct step of the episode has the same t), redelivered.
    """
    per_step = steps.groupBy("step_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("env_id").alias("env_id"), F.first("episode_id").alias("episode_id"),
        F.first("t").alias("t"), F.first("state").alias("state"), F.first("action").alias("action"))
    reg = envs.select("env_id", "state_size", "action_size", F.lit(True).alias("registered"))
    # Peers at the same (episode, t), counted over distinct steps; groups are tiny.
    joined = per_step.join(reg, "env_id", "left").withColumn(
        "same_t", F.count(F.lit(1)).over(Window.partitionBy("episode_id", "t")))
    same_t = F.col("same_t")
    width = F.coalesce(F.col("state_size"), F.lit(STATE_WIDTH))
    actions = F.coalesce(F.col("action_size"), F.lit(ACTIONS))
    problems = F.filter(F.array(
        F.when(F.col("state").isNull(), F.lit("no_state")),
        F.when(F.col("state").isNotNull() & (F.size("state") != width), F.lit("state_width")),
        F.when(F.col("action").isNull(), F.lit("no_action")),
        F.when(F.col("action").isNotNull() & ((F.col("action") < 0) | (F.col("action") >= actions)),
               F.lit("bad_action")),
        F.when(F.col("registered").isNull(), F.lit("unregistered_env")),
        F.when(same_t > 1, F.lit("repeated_t")),
        F.when(F.col("copies") > 1, F.lit("redelivered")),
    ), lambda p: p.isNotNull())
    return joined.select("step_id", "copies", F.explode(problems).alias("problem")) \
        .select("step_id", "problem", "copies")


def transitions(steps: DataFrame, penalty: float = TERMINAL_REWARD, width: int = STATE_WIDTH,
                arrival: str | None = None) -> DataFrame:
    """Pair each valid step with the state of the next step of its episode.

    A step is valid when its state has ``width`` values and its action is set, and
    no other distinct step of the episode shares its t. A done step yields a
    transition with no next state and the reward replaced by ``penalty``; any other
    valid step needs a valid step at t + 1. One window over each episode, which is
    bounded by the environment's step limit, does the whole pairing.

    With ``arrival``, a column that tells when each step arrived, the result has it too: the
    later arrival of the two steps that make the transition.
    """
    more = [arrival] if arrival else []
    uniq = dedup_steps(steps)
    by_t = Window.partitionBy("episode_id").orderBy("t")
    peers = F.count(F.lit(1)).over(by_t.rangeBetween(0, 0))
    valid = (F.coalesce(F.size("state") == width, F.lit(False)) & F.col("action").isNotNull() & (peers == 1))
    marked = uniq.select("step_id", "env_id", "episode_id", "t", "ts", "state", "action", "reward",
                         "done", valid.alias("valid"), *more)
    nxt = lambda c: F.lead(c).over(by_t)
    paired = marked.select("*", nxt("t").alias("next_t"), nxt("valid").alias("next_valid"),
                           nxt("state").alias("next_state"), *[nxt(c).alias("next_arrival") for c in more])
    keep = F.col("valid") & (F.col("done") | (
        (F.col("next_t") == F.col("t") + 1) & F.coalesce(F.col("next_valid"), F.lit(False))))
    return paired.where(keep).select(
        "step_id", "env_id", "episode_id", "t", "ts", "state", "action",
        F.when(F.col("done"), F.lit(penalty)).otherwise(F.col("reward")).alias("reward"),
        F.when(F.col("done"), F.lit(None)).otherwise(F.col("next_state")).alias("next_state"), "done",
        *[F.when(F.col("done"), F.col(c)).otherwise(F.greatest(c, "next_arrival")).alias(c) for c in more])


def replay_window(trans: DataFrame, n: int = MEMORY, salts: int = 64) -> DataFrame:
    """The newest ``n`` transitions of each environment (by ts, then step_id).

    Two phases, so a busy environment never lands whole in one task: first the
    newest n of each (environment, salt) group, with the salt a hash of step_id,
    then the newest n of those at most ``salts * n`` rows per environment.
    """
    newest = [F.desc("ts"), F.desc("step_id")]
    salt = F.pmod(F.xxhash64("step_id"), F.lit(salts))
    cols = trans.select("env_id", "step_id", "episode_id", "ts").withColumn("_salt", salt)
    first = cols.withColumn("_r", F.row_number().over(Window.partitionBy("env_id", "_salt").orderBy(*newest))) \
        .where(F.col("_r") <= n)
    ranked = first.select("env_id", "step_id", "episode_id", "ts",
                          F.row_number().over(Window.partitionBy("env_id").orderBy(*newest)).alias("recency"))
    return ranked.where(F.col("recency") <= n)


def replay_sample(memory: DataFrame, batch: int = REPLAY_BATCH, seed: int = 0) -> DataFrame:
    """Exactly ``batch`` distinct transitions per environment whose memory holds more
    than ``batch``, drawn uniformly by a keyed hash of (seed, step_id)."""
    by_env = Window.partitionBy("env_id")
    draw_order = by_env.orderBy(keyed_uniform("replay", seed, "step_id"), "step_id")
    ranked = memory.select("env_id", "step_id", F.count(F.lit(1)).over(by_env).alias("held"),
                           F.row_number().over(draw_order).alias("draw"))
    return ranked.where((F.col("held") > batch) & (F.col("draw") <= batch)).select(
        "env_id", "step_id", F.col("draw").cast("int").alias("draw"))


EPISODE_SCORES_SQL = """
WITH s AS (SELECT * FROM env_steps QUALIFY row_number() OVER (PARTITION BY step_id) = 1),
e AS (SELECT episode_id, min(env_id) AS env_id, count(*) AS steps_logged,
             min(t) FILTER (WHERE done) AS score FROM s GROUP BY episode_id)
SELECT e.env_id, e.episode_id, e.score, e.steps_logged,
       (SELECT min(ts) FROM s WHERE s.episode_id = e.episode_id AND s.done AND s.t = e.score) AS ended_at
FROM e WHERE score IS NOT NULL
"""

EPISODE_INTEGRITY_SQL = """
WITH p AS (SELECT episode_id, step_id, count(*) AS copies, min(env_id) AS env_id, min(t) AS t,
                  bool_or(done) AS done
           FROM env_steps GROUP BY ALL)
SELECT episode_id, min(env_id) AS env_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS steps,
       min(t) AS first_t, max(t) AS last_t, CAST(max(t) + 1 - count(DISTINCT t) AS INTEGER) AS missing,
       bool_or(done) AS finished
FROM p GROUP BY episode_id
"""

LATE_STEP_REPORT_SQL = """
WITH p AS (SELECT step_id, min(env_id) AS env_id, min(ts) AS ts, min(logged_at) AS logged_at
           FROM env_steps GROUP BY step_id),
d AS (SELECT env_id, date_diff('microsecond', ts, logged_at) / 1e6 AS delay FROM p)
SELECT env_id, count(*) AS steps, count(*) FILTER (WHERE delay > 3600) AS late,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay < 0) AS early
FROM d GROUP BY env_id
"""

ENV_SUMMARY_SQL = """
WITH s AS (SELECT * FROM env_steps QUALIFY row_number() OVER (PARTITION BY step_id) = 1),
e AS (SELECT episode_id, min(env_id) AS env_id, count(*) AS steps,
             min(t) FILTER (WHERE done) AS score FROM s GROUP BY episode_id),
g AS (SELECT env_id, CAST(sum(steps) AS BIGINT) AS steps, count(*) AS episodes, count(score) AS finished,
             avg(score) AS mean_score, max(score) AS max_score FROM e GROUP BY env_id)
SELECT g.*, envs.env_id IS NOT NULL AS registered, envs.kind
FROM g LEFT JOIN envs ON g.env_id = envs.env_id
"""

EPSILON_SCHEDULE_SQL = """
WITH s AS (SELECT * FROM env_steps QUALIFY row_number() OVER (PARTITION BY step_id) = 1),
e AS (SELECT episode_id, min(env_id) AS env_id, min(ts) AS first_ts, count(*) AS steps
      FROM s GROUP BY episode_id),
n AS (SELECT *, CAST(row_number() OVER w - 1 AS INTEGER) AS episode_index,
             CAST(sum(steps) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) > 32 AS INTEGER) AS replay
      FROM e WINDOW w AS (PARTITION BY env_id ORDER BY first_ts, episode_id)),
r AS (SELECT *, CAST(coalesce(sum(replay) OVER (PARTITION BY env_id ORDER BY first_ts, episode_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS earlier_replays
      FROM n)
SELECT env_id, episode_id, episode_index, earlier_replays, power(0.995, least(earlier_replays, 919)) AS epsilon
FROM r
"""

BUILD_TRANSITIONS_SQL = """
WITH s AS (SELECT * FROM env_steps QUALIFY row_number() OVER (PARTITION BY step_id) = 1),
v AS (SELECT *, coalesce(len(state) = 4, false) AND action IS NOT NULL
                AND count(*) OVER (PARTITION BY episode_id, t) = 1 AS valid FROM s)
SELECT a.step_id, a.env_id, a.episode_id, a.t, a.ts, a.state, a.action,
       CASE WHEN a.done THEN -10.0 ELSE a.reward END AS reward,
       CASE WHEN a.done THEN NULL ELSE b.state END AS next_state, a.done
FROM v a LEFT JOIN v b ON b.episode_id = a.episode_id AND b.t = a.t + 1 AND b.valid
WHERE a.valid AND (a.done OR b.step_id IS NOT NULL)
"""

REPLAY_WINDOW_SQL = """
WITH s AS (SELECT * FROM env_steps QUALIFY row_number() OVER (PARTITION BY step_id) = 1),
v AS (SELECT *, coalesce(len(state) = 4, false) AND action IS NOT NULL
                AND count(*) OVER (PARTITION BY episode_id, t) = 1 AS valid FROM s),
tr AS (SELECT a.* FROM v a LEFT JOIN v b ON b.episode_id = a.episode_id AND b.t = a.t + 1 AND b.valid
       WHERE a.valid AND (a.done OR b.step_id IS NOT NULL)),
r AS (SELECT env_id, step_id, episode_id, ts,
             CAST(row_number() OVER (PARTITION BY env_id ORDER BY ts DESC, step_id DESC) AS INTEGER) AS recency
      FROM tr)
SELECT * FROM r WHERE recency <= 2000
"""

EPISODE_REPORT_SQL = """
WITH sched AS (""" + EPSILON_SCHEDULE_SQL + """),
sc AS (""" + EPISODE_SCORES_SQL + """)
SELECT r.env_id, r.episode_id, r.episode_index, sc.score, r.epsilon, r.episode_index % 50 = 0 AS checkpoint
FROM sched r JOIN sc ON r.episode_id = sc.episode_id
"""

VALIDATE_ENV_STEPS_SQL = """
WITH p AS (SELECT step_id, count(*) AS copies, any_value(env_id) AS env_id,
                  any_value(episode_id) AS episode_id, any_value(t) AS t, any_value(state) AS state,
                  any_value(action) AS action
           FROM env_steps GROUP BY step_id),
j AS (SELECT p.*, e.state_size, e.action_size, e.env_id IS NOT NULL AS registered,
             count(*) OVER (PARTITION BY p.episode_id, p.t) AS same_t
      FROM p LEFT JOIN envs e ON p.env_id = e.env_id)
SELECT step_id, 'no_state' AS problem, copies FROM j WHERE state IS NULL
UNION ALL SELECT step_id, 'state_width', copies FROM j
  WHERE state IS NOT NULL AND len(state) <> coalesce(state_size, 4)
UNION ALL SELECT step_id, 'no_action', copies FROM j WHERE action IS NULL
UNION ALL SELECT step_id, 'bad_action', copies FROM j
  WHERE action IS NOT NULL AND (action < 0 OR action >= coalesce(action_size, 2))
UNION ALL SELECT step_id, 'unregistered_env', copies FROM j WHERE NOT registered
UNION ALL SELECT step_id, 'repeated_t', copies FROM j WHERE same_t > 1
UNION ALL SELECT step_id, 'redelivered', copies FROM j WHERE copies > 1
"""
