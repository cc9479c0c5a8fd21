"""Executor-side Python (pandas grouped functions, the data source) must run
when the package is importable only on the driver."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_python_tasks_run_without_the_package_on_executors(data_dir, scratch):
    work = tempfile.mkdtemp(prefix="elsewhere-", dir=scratch)
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .getOrCreate())
        from gridshare.plans import analytics
        n = analytics.opponent_adjusted_pass_rate(spark, {os.path.join(data_dir, 'sf0.001')!r}).count()
        print("rows", n)
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=work, env=env, capture_output=True,
                         text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows" in out.stdout
