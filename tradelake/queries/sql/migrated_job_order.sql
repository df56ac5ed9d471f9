-- uses: jobs=migrated_jobs, job_order
SELECT job_name, source_file, job_level, run_order, has_unknown FROM jobs JOIN job_order USING (job_name)
