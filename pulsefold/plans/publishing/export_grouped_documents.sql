SELECT recording_id, output_file, to_json({
    pwid: pwid,
    device: 'Pixel Watch',
    metadata: {version: '1.0', units: {heartRate: 'bpm', stepCount: 'count', acceleration: 'mg'}},
    data: list(
        {timestamp: timestamp, heart_rate: heart_rate, step_count: step_count} ORDER BY timestamp
    )
})::VARCHAR AS document
FROM {{grouped_run_report}} JOIN {{downsample_grouped}} USING (recording_id, pwid)
GROUP BY recording_id, output_file, pwid
