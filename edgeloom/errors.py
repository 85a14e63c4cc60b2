"""Exceptions raised for invalid input."""


class GraphError(ValueError):
    """Base class for errors in a graph's definition, data or storage."""


class InvalidKeyError(GraphError):
    """A vertex key is null or duplicated, or an edge key's type is incompatible with it."""


class NonNumericFeatureError(GraphError):
    """Strict feature selection encountered a non-numeric property."""


class GraphKindError(GraphError):
    """A homogeneous graph was given where a heterogeneous one is required, or vice versa."""


class SchemaMismatchError(GraphError):
    """The data doesn't match the target table's schema."""


class TargetExistsError(GraphError):
    """A write would overwrite existing data."""


class DataNotFoundError(GraphError):
    """No complete dataset exists at the requested location."""
