"""Let expression builders accept a column name, as PySpark's built-in functions do."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a builder to accept a column name as its first argument and cache the expression per name.

    Each expression node costs several JVM calls, which adds up to a second for a full decoder.
    """

    # An expression is bound to one JVM, so the SparkContext is part of the cache key.
    @lru_cache(maxsize=64)
    def build_cached(
        _context: SparkContext, name: str, *args: Hashable, **kwargs: Hashable
    ) -> Column:
        return build(col(name), *args, **kwargs)

    @wraps(build)
    def wrapper(column: Column | str, *args: Hashable, **kwargs: Hashable) -> Column:
        if isinstance(column, str):
            return build_cached(SparkContext.getOrCreate(), column, *args, **kwargs)
        return build(column, *args, **kwargs)

    return wrapper
