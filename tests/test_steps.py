import numpy as np
import pytest

from ridgeline.operators import experience as ex
from ridgeline.operators.network import CART_Q, forward
from ridgeline.plans import bank as bank_jobs
from ridgeline.plans import digits as digit_jobs
from ridgeline.plans import steps as step_jobs
from ridgeline.sources import checkpoints
from ridgeline.sources.tables import read_table
from tests.helpers import step, steps_frame
from tests.oracle import assert_same

ORACLES = [
    ("episode_scores", ex.EPISODE_SCORES_SQL),
    ("episode_integrity", ex.EPISODE_INTEGRITY_SQL),
    ("late_step_report", ex.LATE_STEP_REPORT_SQL),
    ("env_summary", ex.ENV_SUMMARY_SQL),
    ("epsilon_schedule", ex.EPSILON_SCHEDULE_SQL),
    ("episode_report", ex.EPISODE_REPORT_SQL),
    ("validate_env_steps", ex.VALIDATE_ENV_STEPS_SQL),
    ("build_transitions", ex.BUILD_TRANSITIONS_SQL),
    ("replay_window", ex.REPLAY_WINDOW_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES)
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(step_jobs, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", ORACLES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(step_jobs, name)(spark, odd), sql, odd)


def test_score_is_last_step_number(spark):
    rows = [step(i, 1, 1, i, done=(i == 4)) for i in range(5)]
    out = ex.episode_scores(steps_frame(spark, rows)).collect()
    assert [(r["score"], r["steps_logged"]) for r in out] == [(4, 5)]


def test_transitions_rules(spark):
    # Made-up step log with a copy, a bad state, a repeated t and a lost step.
    rows = [
        step(1, 1, 1, 0), step(2, 1, 1, 1), step(2, 1, 1, 1),           # a redelivered copy
        step(3, 1, 1, 2, state=[1.0, 2.0, 3.0]),                          # bad state
        step(4, 1, 1, 3), step(5, 1, 1, 4, done=True, reward=1.0),
        step(6, 1, 2, 0), step(7, 1, 2, 0), step(8, 1, 2, 1, done=True),  # repeated t
        step(9, 1, 3, 0), step(10, 1, 3, 2, done=True),                   # a lost step
    ]
    got = {r["step_id"]: r for r in ex.transitions(steps_frame(spark, rows)).collect()}
    assert sorted(got) == [1, 4, 5, 8, 10]
    assert got[1]["next_state"] == [1.0] * 4 and got[1]["reward"] == 1.0
    assert got[5]["next_state"] is None and got[5]["reward"] == -10.0
    assert got[4]["next_state"] == [4.0] * 4


def test_transitions_never_cross_episodes(spark, sf001):
    trans = step_jobs.build_transitions(spark, sf001)
    steps = ex.dedup_steps(read_table(spark, sf001, "env_steps"))
    nxt = trans.where("not done").alias("a").join(
        steps.alias("b"), (trans.episode_id == steps.episode_id) & (steps.t == trans.t + 1))
    assert nxt.count() == trans.where("not done").count()


def test_epsilon_schedule_decay_and_floor(spark):
    # 1001 episodes of 33 steps each: every episode is followed by a replay.
    rows = []
    sid = 0
    for e in range(1001):
        for t in range(33):
            sid += 1
            rows.append(step(sid, 7, e, t, done=(t == 32), ts_s=e * 100 + t))
    sched = {r["episode_index"]: r for r in ex.epsilon_schedule(steps_frame(spark, rows)).collect()}
    for k, want in [(0, 1.0), (1, 0.995), (100, 0.605770), (918, 0.010037), (919, 0.009986),
                    (1000, 0.009986)]:
        assert sched[k]["earlier_replays"] == k
        assert sched[k]["epsilon"] == pytest.approx(want, abs=5e-7)


def test_replay_window_and_sample(spark):
    rows = [step(i, 1, 1, i) for i in range(33)] + [step(100 + i, 2, 2, i) for i in range(34)]
    trans = ex.transitions(steps_frame(spark, rows))
    memory = ex.replay_window(trans, n=32)
    counts = {r["env_id"]: r["count"] for r in memory.groupBy("env_id").count().collect()}
    assert counts == {1: 32, 2: 32}
    full = ex.replay_window(trans)
    sample = ex.replay_sample(full, 32, seed=5).collect()
    assert {r["env_id"] for r in sample} == {2}  # env 1 holds exactly 32 transitions
    assert len({r["step_id"] for r in sample}) == 32 and sorted(r["draw"] for r in sample) == list(range(1, 33))
    again = ex.replay_sample(full, 32, seed=5).collect()
    assert sorted(sample) == sorted(again)


def test_replay_window_keeps_newest(spark, sf001):
    memory = step_jobs.replay_window(spark, sf001)
    assert memory.groupBy("env_id").count().agg({"count": "max"}).first()[0] <= ex.MEMORY


def test_td_targets_examples(spark, sf001):
    stored = read_table(spark, sf001, "model_checkpoints")
    _, weights = checkpoints.load_weights(stored, "cart_q")
    trans = ex.transitions(read_table(spark, sf001, "env_steps")).orderBy("step_id").limit(200)
    rows = trans.collect()
    got = {r["step_id"]: r for r in step_jobs.td_targets_of(trans, weights).collect()}
    for r in rows:
        q = forward(weights, np.array([r["state"]]), CART_Q)[0]
        new = r["reward"] if r["done"] else r["reward"] + 0.95 * forward(weights, np.array([r["next_state"]]),
                                                                        CART_Q)[0].max()
        want = q.copy()
        want[r["action"]] = new
        np.testing.assert_allclose(got[r["step_id"]]["target"], want, rtol=1e-9)
        assert got[r["step_id"]]["td_error"] == pytest.approx(new - q[r["action"]])


def test_epsilon_greedy_zero_never_explores(spark, sf001):
    out = step_jobs.epsilon_greedy(spark, sf001)
    assert out.where("explore or action != greedy").count() == 0
    explored = step_jobs.epsilon_greedy(spark, sf001, epsilon=1.0)
    assert explored.where("not explore").count() == 0


def test_integrity_counts_copies_and_gaps(spark):
    rows = [step(1, 1, 1, 0), step(1, 1, 1, 0), step(2, 1, 1, 2, done=True)]
    r = ex.episode_integrity(steps_frame(spark, rows)).first()
    assert (r["rows"], r["steps"], r["first_t"], r["last_t"], r["missing"], r["finished"]) == (3, 2, 0, 2, 1, True)


def test_validate_steps(spark):
    # Made-up registry and steps carrying one problem each.
    envs = spark.createDataFrame([(1, "pole", 4, 2, 200)], "env_id long, kind string, state_size int, "
                                                            "action_size int, max_steps int")
    rows = [step(1, 1, 1, 0, state=None), step(2, 1, 1, 1, action=None), step(3, 1, 1, 2, action=5),
            step(4, 9, 2, 0), step(5, 1, 1, 3), step(6, 1, 1, 3), step(7, 1, 1, 4), step(7, 1, 1, 4)]
    got = {(r["step_id"], r["problem"]): r["copies"] for r in ex.validate_steps(steps_frame(spark, rows), envs).collect()}
    assert got == {(1, "no_state"): 1, (2, "no_action"): 1, (3, "bad_action"): 1, (4, "unregistered_env"): 1,
                   (5, "repeated_t"): 1, (6, "repeated_t"): 1, (7, "redelivered"): 2}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    steps = read_table(spark, sf001, "env_steps")
    a = sorted(ex.transitions(steps.repartition(1)).select("step_id", "next_state").collect())
    b = sorted(ex.transitions(steps.repartition(7)).select("step_id", "next_state").collect())
    assert a == b


def test_policy_agreement_and_q_summary_agree_with_scores(spark, sf001):
    greedy = {r["step_id"]: r for r in step_jobs.epsilon_greedy(spark, sf001).collect()}
    steps = {r["step_id"]: r for r in ex.dedup_steps(read_table(spark, sf001, "env_steps")).collect()}
    per_env = {}
    for sid, g in greedy.items():
        s = steps[sid]
        if s["action"] is None:
            continue
        n, k = per_env.get(s["env_id"], (0, 0))
        per_env[s["env_id"]] = (n + 1, k + int(s["action"] == g["greedy"]))
    got = {r["env_id"]: (r["steps"], r["greedy_steps"]) for r in step_jobs.greedy_policy_agreement(spark, sf001).collect()}
    assert got == per_env
    summary = step_jobs.q_value_summary(spark, sf001).collect()
    assert sum(r["states"] for r in summary) == 2 * len(greedy)
    assert all(r["min_q"] <= r["mean_q"] <= r["max_q"] for r in summary)


def test_quarantine_and_dedup_tables_written(spark, sf001, scratch):
    written = {"steps": step_jobs.dedup_env_steps, "step_quarantine": step_jobs.validate_env_steps,
               "contact_quarantine": bank_jobs.validate_bank_contacts, "image_quarantine": digit_jobs.validate_digit_images}
    for name, job in written.items():
        got = job(spark, sf001, scratch)
        table = spark.read.parquet(f"{scratch}/{name}")
        assert table.columns == got.columns
        assert table.count() == got.count() == job(spark, sf001).count() > 0
    steps = spark.read.parquet(f"{scratch}/steps")
    assert steps.count() == steps.select("step_id").distinct().count()
