"""DataFrame-to-DataFrame operators of the load path and its reports."""
