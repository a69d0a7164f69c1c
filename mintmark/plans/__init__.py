"""The batch jobs: landing responses, building the warehouse and running both as one daily job."""
