"""Domain-neutral DataFrame operators reused by the title, link and visit jobs."""
