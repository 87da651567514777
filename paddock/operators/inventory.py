"""Every field that JSON bodies hold, with its types and how often it occurs.

Bodies can have any shape and depth, which no schema or fixed plan covers. So
each Arrow batch of bodies is walked in Python and leaves only its own counts;
Spark adds these up.
"""

from __future__ import annotations

import json
import sys
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.documents import is_json_object


class _Object(list):
    """The (name, value) pairs of a JSON object, repeated names included."""


_TYPES = {_Object: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def field_counts(body: str) -> Counter:
    """How often each (path, type) occurs below the top object of ``body``."""
    top = json.loads(body, object_pairs_hook=_Object, parse_int=lambda _: 0.0, parse_float=lambda _: 0.0, strict=False)
    found, open_values = Counter(), [("", top)]
    while open_values:
        path, value = open_values.pop()
        if type(value) is _Object:
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for child, v in inner:
            found[child, _TYPES[type(v)]] += 1
            if isinstance(v, list):
                open_values.append((child, v))
    return found


def field_inventory(pages: DataFrame) -> DataFrame:
    """Per dataset, path and JSON type: values found and pages that hold one."""
    import pyarrow as pa
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def count(batches):
        for batch in batches:
            found, holding = Counter(), Counter()
            for dataset, body in zip(batch["dataset"].to_pylist(), batch["body"].to_pylist()):
                for (path, kind), n in field_counts(body).items():
                    key = dataset, path.encode("utf-8", "replace").decode(), kind
                    found[key] += n
                    holding[key] += 1
            rows = [(*key, n, holding[key]) for key, n in found.items()]
            names = ["dataset", "path", "type", "found", "pages"]
            types = [pa.string()] * 3 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    bodies = pages.where(is_json_object(F.col("body"))).select("dataset", "body")
    counts = bodies.mapInArrow(count, "dataset string, path string, type string, found bigint, pages bigint")
    return counts.groupBy("dataset", "path", "type").agg(F.sum("found").alias("found"), F.sum("pages").alias("pages"))
