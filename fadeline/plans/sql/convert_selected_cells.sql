-- uses: convert_all_datasets
SELECT * FROM convert_all_datasets
WHERE dataset || '/' || batch IN (
        'control/Dataset_1_NCA_battery', 'clock/Batch-2', 'operation/Group_2', 'batch/2018-04-12')
   OR dataset || '/' || batch || '/' || cell_name IN (
        'status/all/1.5C_unit-1', 'batch/2017-05-12/#1', 'batch/2017-05-12/#9')
