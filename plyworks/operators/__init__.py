"""DataFrame-to-DataFrame operators that the jobs and queries are composed from."""
