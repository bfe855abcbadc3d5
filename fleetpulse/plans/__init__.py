"""Reports over the silver and gold tables, and the named jobs that read raw tables."""
