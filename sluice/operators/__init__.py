"""DataFrame -> DataFrame operators.  Each is lazy: it only adds to the plan."""
