"""Tree aggregation of fingerprints across a corpus, with bounded fan-in per bucket.

If every block wrote to every bucket, a frequent fingerprint's bucket would receive rows from all
blocks, and rows would shrink to one fingerprint each. The corpus is therefore partitioned into regions,
each with its own buckets. A bucket combines its region's input and forwards each fingerprint once, to
a tier with fewer, larger regions. The last tier has one region. Two tiers handle over 100 TB of text.
"""

import math
from typing import NamedTuple

import numpy as np
import xxhash

from tablefit.llm.arrays import assign_buckets

FAN_IN = 8_192


class Tier(NamedTuple):
    """One aggregation level: regions of the corpus, each with one bucket per fingerprint range."""

    n_regions: int
    n_ranges: int

    def draw_region(self, block_id: int) -> int:
        """Assign a block to a region by hash, so that patterns in the ids do not cause skew."""
        return xxhash.xxh3_64_intdigest(b"%d" % block_id) % self.n_regions

    def region_of(self, bucket: int) -> int:
        return bucket // self.n_ranges

    def buckets(
        self, region: int, fingerprints: np.ndarray, salt: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return each fingerprint's bucket, given a region of this tier or the previous one."""
        local_buckets = (
            assign_buckets(fingerprints, self.n_ranges) + salt
        ) % self.n_ranges
        return region % self.n_regions * self.n_ranges + local_buckets


def plan_tiers(n_buckets: int) -> list[Tier]:
    """Plan tiers of about `n_buckets` buckets each, merging at most `FAN_IN` regions into one."""
    n_regions = [math.ceil(n_buckets / FAN_IN)]
    while n_regions[-1] > 1:
        n_regions.append(math.ceil(n_regions[-1] / FAN_IN))
    return [Tier(n, math.ceil(n_buckets / n)) for n in n_regions]
