"""A summary of bounded size, by which tasks set aside what cannot match before they fetch or shuffle anything."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.sources.tables import broadcast_array

_SLOTS_PER_HASH = 32
_MAX_SLOTS = 2**22


@dataclass(frozen=True)
class MaxSketch:
    """An upper bound on a number per hash, in 16 MB at most. A fuller sketch overstates more, but never understates."""

    slots: Column
    n_slots: int

    @classmethod
    def of(cls, numbers: DataFrame, expected: int) -> "MaxSketch":
        """Run a job that notes the positive ``value`` of each ``hash``, in a table of about ``expected`` rows."""
        slots = np.zeros(
            min(1 << (_SLOTS_PER_HASH * expected).bit_length(), _MAX_SLOTS), np.int32
        )
        places, values = (
            numbers.groupBy(F.col("hash").bitwiseAND(len(slots) - 1))
            .max("value")
            .toArrow()
            .columns
        )
        slots[places.to_numpy()] = values.to_numpy()
        return cls(broadcast_array(numbers.sparkSession, pa.array(slots)), len(slots))

    def at_most(self, hashed: Column) -> Column:
        """The bound for a hash. It is 0 for nearly all that were not noted."""
        return F.get(self.slots, hashed.bitwiseAND(self.n_slots - 1).cast("int"))
