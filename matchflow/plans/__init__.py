"""Plans: the shared lazy plan over the inputs, and the jobs that write stored tables."""
