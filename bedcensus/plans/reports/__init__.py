"""Weekly reporting and ad hoc SQL queries against the warehouse."""
