"""Dictionary-encode values as integer IDs that are stable across batches."""

import numpy as np
import pyarrow as pa


class IdEncoder:
    """Assigns zero-based IDs to distinct values in order of first appearance."""

    def __init__(self, values: pa.Array):
        self.values = values

    def number(self, values: pa.Array) -> np.ndarray:
        """Return the ID of each value, appending unseen values to `self.values`."""
        n_known = len(self.values)
        encoded = pa.concat_arrays(
            [self.values, values.cast(self.values.type)]
        ).dictionary_encode()
        self.values = encoded.dictionary
        return encoded.indices[n_known:].to_numpy()
