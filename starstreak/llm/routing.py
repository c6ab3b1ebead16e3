"""Multi-hop shuffle routing that keeps messages large when there are very many shards.

A task that wrote directly to a million shards would send a million tiny messages. Instead, it
writes to a few groups of shards. The tasks in each group combine their input and repartition it
into smaller groups, until each group is a single shard. The cost per byte is the same at every hop.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext

FAN_OUT = 256


@dataclass(frozen=True)
class Hop:
    """One shuffle stage that routes data to groups of `width` shards, out of `n_shards` in total."""

    n_shards: int
    width: int

    def tasks(self, shards: np.ndarray | int) -> np.ndarray:
        """Return the destination task to which the current task sends each shard's data.

        Routing depends only on the shard and the sender's partition ID, so a retried task sends
        the same data to the same destinations regardless of input order.
        """
        group_start = shards // self.width * self.width
        partition_id = TaskContext.get().partitionId() if self.width > 1 else 0
        return group_start + partition_id % np.minimum(
            self.width, self.n_shards - group_start
        )


def plan_hops(n_shards: int, fan_out: int = FAN_OUT) -> list[Hop]:
    """Plan the fewest hops such that no task sends to more than `fan_out` tasks."""
    if fan_out < 2:
        raise ValueError("a task must be able to send to two others")
    n_hops = 1
    while fan_out**n_hops < n_shards:
        n_hops += 1
    branching_factor = min(math.ceil(n_shards ** (1 / n_hops)), fan_out)
    return [
        Hop(n_shards, branching_factor**remaining)
        for remaining in reversed(range(n_hops))
    ]
