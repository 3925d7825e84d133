"""DataFrame -> DataFrame operators of the de-identification engine."""
