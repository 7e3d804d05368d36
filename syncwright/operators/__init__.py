"""Schema-generic DataFrame operators: merge, change feeds, identity, checks, ordered scans."""
