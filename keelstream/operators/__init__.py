"""DataFrame transformations shared by batch jobs and micro-batches. None of them writes data."""
