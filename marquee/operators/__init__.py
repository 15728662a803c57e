"""DataFrame-to-DataFrame operators of the segment job and its reports."""
