"""Job exceptions with user-facing error messages."""


class JobError(Exception):
    """Base class for fatal job errors whose message fully explains the cause."""


class SchemaError(JobError):
    """An input column is missing or has an unsupported type."""


class ModelMismatchError(JobError):
    """A saved model is incompatible with the requested windows or report."""


class NoTrainingWindowsError(JobError):
    """No series is long enough to produce a training window."""


class DataQualityError(JobError):
    """A job's output failed its data quality check."""
