"""Runnable jobs and reports. Each public function takes (spark, data_dir)."""
