"""Storage for tables, job state and intermediate results.

Jobs never delete or overwrite stored data. They write to a new folder and then commit it to a journal, so a job
interrupted at any point leaves the previous state readable. They remove only their own intermediate results.
"""
