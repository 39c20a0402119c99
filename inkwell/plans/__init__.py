"""Plans that compose operators: the sync runs, the reports and the runnable jobs."""
