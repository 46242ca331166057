"""Fault injection that fails Spark tasks mid-execution to simulate executor loss."""

from pyspark import TaskContext


def fail_first_attempt(generator_fn):
    """Wrap ``generator_fn`` so that a task's first attempt fails after yielding one item."""

    def wrapper(*args):
        for item in generator_fn(*args):
            yield item
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError("stopped by the test")

    return wrapper
