"""ridgeline: feature preparation, data-parallel neural-network training, scoring,
evaluation and offline Q-learning, written as Spark DataFrame jobs.

Every public function takes DataFrames (or a session and a folder of tables) and
returns DataFrames; the heavy work runs on executors, and only small, size-checked
objects (statistics, vocabularies, network weights) ever reach the Spark driver.
"""

__all__ = ["session"]
