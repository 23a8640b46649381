from clinifeed.cli import main

main()
