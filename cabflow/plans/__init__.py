"""Query plans over whole tables, each a function of (spark, folder)
returning a DataFrame, plus DataFrame-in/DataFrame-out cores that the
streaming jobs reuse."""
