-- The 20 stored metrics' share rows, stacked.
SELECT * FROM (
  {metric_run_concepts}
)
UNION ALL
SELECT * FROM (
  {metric_shell_coverages}
)
UNION ALL
SELECT * FROM (
  {metric_air_yards}
)
UNION ALL
SELECT * FROM (
  {metric_targeted_routes}
)
UNION ALL
SELECT * FROM (
  {metric_time_to_pass}
)
UNION ALL
SELECT * FROM (
  {metric_time_to_pressure}
)
UNION ALL
SELECT * FROM (
  {metric_downs}
)
UNION ALL
SELECT * FROM (
  {metric_yards_to_go}
)
UNION ALL
SELECT * FROM (
  {metric_run_gap}
)
UNION ALL
SELECT * FROM (
  {metric_play_action}
)
UNION ALL
SELECT * FROM (
  {metric_pressure_allowed}
)
UNION ALL
SELECT * FROM (
  {metric_pass_rushers}
)
UNION ALL
SELECT * FROM (
  {metric_men_in_box}
)
UNION ALL
SELECT * FROM (
  {metric_qb_position}
)
UNION ALL
SELECT * FROM (
  {metric_win_probability}
)
UNION ALL
SELECT * FROM (
  {metric_yards_gained}
)
UNION ALL
SELECT * FROM (
  {metric_field_position}
)
UNION ALL
SELECT * FROM (
  {metric_run_vs_pass}
)
UNION ALL
SELECT * FROM (
  {metric_dropback_result}
)
UNION ALL
SELECT * FROM (
  {metric_no_huddle}
)
