"""DataFrame -> DataFrame operators of the sync and its reports."""
